-- Every run loads, checks and summarises all that arrived before it, from scratch.
WITH lines AS MATERIALIZED (
    SELECT *, max(arrived_at) OVER file AS complete_at, bool_or(is_bad) OVER file AS is_rejected
    FROM ${feed_lines}
    WINDOW file AS (PARTITION BY object_key)
),
uploads AS (
    WITH source_lines AS (SELECT * FROM airport_feed)
    SELECT uploaded_at, bool_or(is_bad) AS fails FROM ${judged_lines} GROUP BY uploaded_at
),
lists AS MATERIALIZED ${loadable_airports},
runs AS (
    SELECT DISTINCT date_trunc('hour', complete_at) + INTERVAL 1 HOUR AS run_at
    FROM (SELECT complete_at FROM lines UNION SELECT uploaded_at FROM uploads)
),
raw_bookings AS MATERIALIZED (SELECT * FROM runs JOIN lines ON complete_at < run_at WHERE is_record AND NOT is_rejected),
raw_airports AS MATERIALIZED (
    SELECT * FROM runs JOIN lists ON uploaded_at < run_at QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY run_at)
),
judged AS (
    SELECT run_at, CASE
        WHEN (SELECT arg_max(fails, uploaded_at) FROM uploads WHERE uploaded_at < run_at) THEN 'load_failed'
        WHEN run_at NOT IN (SELECT run_at FROM raw_bookings INTERSECT SELECT run_at FROM raw_airports) THEN 'no_data'
        WHEN run_at IN (SELECT run_at FROM raw_airports GROUP BY run_at HAVING count(*) > count(DISTINCT AirportCode))
            THEN 'check_failed'
        WHEN EXISTS (
            WITH source_bookings AS (SELECT * FROM raw_bookings WHERE raw_bookings.run_at = runs.run_at AND UniqueId IS NULL)
            SELECT 1 FROM ${staged_rows}
        ) THEN 'check_failed'
        ELSE 'published'
    END AS status
    FROM runs
),
log AS MATERIALIZED (SELECT *, max(run_at) FILTER (status = 'published') OVER (ORDER BY run_at) AS published_at FROM judged),
summaries AS (
    SELECT published_at, summary.*
    FROM (SELECT DISTINCT published_at FROM log), LATERAL (
        WITH source_bookings AS (SELECT * FROM raw_bookings WHERE run_at = published_at),
        source_airports AS (SELECT * FROM raw_airports WHERE run_at = published_at)
        SELECT * FROM ${summary_rows}
    ) AS summary
)
SELECT * FROM log LEFT JOIN summaries USING (published_at)
