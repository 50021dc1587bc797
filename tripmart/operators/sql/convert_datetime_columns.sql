WITH source_times AS (SELECT place AS record_no, column_name, text_value AS time_text FROM ${quote_texts})
SELECT * FROM (SELECT record_no, column_name, parsed_time FROM ${parsed_times}) PIVOT (
    max(parsed_time) FOR column_name IN ('quoted_at', 'expires_at', 'travel_date', 'ticketed_at', 'valid_from')
)
