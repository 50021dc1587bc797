WITH nodes AS ${export_nodes},
cells AS (
    SELECT object_key, line_no, column_name, column_type, has_arrays, value
    FROM nodes JOIN ${export_columns} USING (object_key, path)
    WHERE kind NOT IN ('null', 'nan')
),
source_texts AS (
    SELECT object_key AS source, line_no AS place, column_name, value ->> '$' AS text_value
    FROM cells
    WHERE column_type = 'string' AND NOT has_arrays
),
sampled_texts AS ${stripped_texts},
source_times AS (
    SELECT source, place, column_name, is_datetime, text_value AS time_text
    FROM sampled_texts JOIN ${sample_verdicts} USING (source, column_name)
)
SELECT
    object_key, line_no, column_name, column_type,
    CASE column_type WHEN 'bigint' THEN value::varchar::bigint WHEN 'tinyint' THEN (value::varchar = 'true')::bigint END AS long_value,
    CASE column_type WHEN 'double' THEN value::varchar::double END AS double_value,
    NULL::timestamp AS time_value,
    NULL::varchar AS text_value,
    CASE WHEN has_arrays THEN value::varchar END AS json_value
FROM cells
WHERE column_type != 'string' OR has_arrays
UNION ALL
SELECT
    source, place, column_name, if(is_datetime, 'timestamp_ntz', 'string'), NULL, NULL,
    if(is_datetime, parsed_time, NULL), if(is_datetime, NULL, time_text), NULL
FROM ${parsed_times}
WHERE NOT is_datetime OR parsed_time IS NOT NULL
