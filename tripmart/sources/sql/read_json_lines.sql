WITH source_lines AS (SELECT * FROM booking_feed),
source_records AS (
    SELECT
        object_key, line_no, is_bad, NOT bool_or(is_bad) OVER (PARTITION BY object_key) AS file_ok,
        CASE WHEN is_bad THEN line END AS bad_text, record
    FROM ${judged_lines}
    WHERE is_bad OR record IS NOT NULL
)
SELECT * FROM ${booking_texts}
