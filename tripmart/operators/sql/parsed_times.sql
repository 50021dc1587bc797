-- The relation source_times with its column time_text read into the further column parsed_time.
WITH cleaned AS (
    SELECT
        *,
        regexp_replace(regexp_replace(time_text, '[\s\p{Z}]*UTC[\s\p{Z}]*', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS bare
    FROM source_times
),
pieces AS (
    SELECT
        *,
        regexp_extract(
            bare,
            '^([0-9/-]{10})(?:([ T])([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d{1,9})?(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
            ['day', 'gap', 'hours', 'minutes', 'seconds', 'fraction', 'sign', 'offset_hours', 'offset_minutes']
        ) AS piece
    FROM cleaned
)
SELECT
    * EXCLUDE (bare, piece),
    CASE
        WHEN regexp_matches(piece.day, '(^|/)0000') THEN NULL
        WHEN regexp_full_match(piece.day, '\d{4}-\d\d-\d\d') THEN try_strptime(piece.day, '%Y-%m-%d')
        WHEN regexp_full_match(piece.day, '\d\d/\d\d/\d{4}') AND piece.gap != 'T' THEN try_strptime(piece.day, '%m/%d/%Y')
        WHEN regexp_full_match(piece.day, '\d{4}/\d\d/\d\d') AND piece.gap = ' ' THEN try_strptime(piece.day, '%Y/%m/%d')
    END
    + to_hours(('0' || piece.hours)::int) + to_minutes(('0' || piece.minutes)::int) + to_seconds(('0' || piece.seconds)::int)
    + to_milliseconds(rpad(piece.fraction[2:4], 3, '0')::int)
    - to_minutes(if(piece.sign = '-', -1, 1) * (60 * ('0' || piece.offset_hours)::int + ('0' || piece.offset_minutes)::int))
        AS parsed_time
FROM pieces
