SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY place))::int AS ordinal, place AS record_no, text_value
FROM ${quote_texts}
WHERE text_value IS NOT NULL
QUALIFY ordinal <= 100
