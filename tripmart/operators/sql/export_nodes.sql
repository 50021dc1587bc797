-- Each value, outside arrays, in the sound export files, with its path of keys joined by the unit separator.
WITH RECURSIVE source_lines AS (SELECT * FROM export_lines),
records AS (
    SELECT * FROM ${judged_lines} QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY object_key)
),
nodes AS (
    SELECT object_key, line_no, '' AS parent, '' AS path, record AS value FROM records WHERE record IS NOT NULL
    UNION ALL
    SELECT object_key, line_no, path, path || chr(31) || key, json_extract(value, '$."' || key || '"')
    FROM (SELECT *, unnest(json_keys(value)) AS key FROM nodes WHERE json_type(value) = 'OBJECT')
)
SELECT
    *,
    CASE
        WHEN json_type(value) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN lower(json_type(value))
        WHEN value::varchar = 'NaN' THEN 'nan'
        WHEN NOT regexp_full_match(value::varchar, '-?\d+') THEN 'float'
        WHEN try_cast(value::varchar AS bigint) IS NULL THEN 'huge'
        ELSE 'integer'
    END AS kind
FROM nodes
WHERE path != ''
