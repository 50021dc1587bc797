-- The relation source_texts with text_value cleaned in each source and column that holds the word UTC.
SELECT * REPLACE (
    CASE
        WHEN bool_or(regexp_matches(text_value, '(^|[^\pL\pN_])UTC($|[^\pL\pN_])')) OVER (PARTITION BY source, column_name)
            THEN regexp_replace(regexp_replace(text_value, '[\s\p{Z}]*UTC[\s\p{Z}]*', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
        ELSE text_value
    END AS text_value
)
FROM source_texts
