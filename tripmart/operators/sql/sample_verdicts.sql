-- Whether each source and column of the relation sampled_texts holds times, by its first hundred values.
SELECT
    source,
    column_name,
    count(*) AS sampled,
    greatest(
        count(*) FILTER (regexp_matches(text_value, '^\d{4}-\d\d-\d\d')),
        count(*) FILTER (regexp_matches(text_value, '^\d\d/\d\d/\d{4}')),
        count(*) FILTER (regexp_matches(text_value, '^\d{4}/\d\d/\d\d \d\d:\d\d:\d\d'))
    ) AS matched,
    5 * matched > 4 * sampled AS is_datetime
FROM (
    SELECT * FROM sampled_texts WHERE text_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, column_name ORDER BY place) <= 100
)
GROUP BY source, column_name
