-- Each uploaded JSON file with its status, layout and the text of its records.
WITH texts AS (
    SELECT object_key, try(decode(body)) AS text FROM booking_uploads WHERE ends_with(object_key, '.json')
),
layouts AS (
    SELECT *, coalesce(CASE WHEN json_valid(text) THEN lower(json_type(text)) END, 'lines') AS layout FROM texts
),
cut AS (
    SELECT
        *,
        CASE layout
            WHEN 'array' THEN json_extract(text, '$[*]')::varchar[]
            WHEN 'lines' THEN list_filter(string_split(text, chr(10)), lambda line: NOT regexp_full_match(line, '[\s\p{Z}]*'))
            ELSE [text]
        END AS records
    FROM layouts
)
SELECT
    object_key,
    CASE
        WHEN text IS NULL THEN 'invalid_utf8'
        WHEN len(list_filter(records, lambda r: NOT (json_valid(r) AND regexp_matches(r, '^\s*\{')))) > 0 THEN 'invalid_json'
        WHEN len(list_filter(records, lambda r: len(json_keys(r)) > 0)) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status,
    layout,
    records
FROM cut
