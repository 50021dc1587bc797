WITH source_texts AS ${quote_texts},
sampled_texts AS ${stripped_texts},
source_times AS (
    SELECT column_name, text_value AS time_text FROM sampled_texts
    UNION ALL
    SELECT column_name, NULL FROM (DESCRIBE fare_quotes) WHERE column_type = 'VARCHAR'
)
SELECT
    column_name,
    coalesce(bool_or(is_datetime), false) AS detected,
    count(time_text) AS non_null,
    count(parsed_time) AS parsed,
    if(detected, non_null - parsed, 0) AS lost,
    min(parsed_time) AS earliest,
    max(parsed_time) AS latest
FROM ${parsed_times} LEFT JOIN ${sample_verdicts} USING (column_name)
GROUP BY column_name
