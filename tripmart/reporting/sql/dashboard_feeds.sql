WITH enriched AS ${int_transactions_enriched},
cells AS (
    SELECT
        *,
        CASE
            WHEN value IS NULL THEN 'null'
            WHEN column_name = 'TransactionDateUTC' THEN 'month'
            WHEN column_name IN ('SegmentNumber', 'LegNumber', 'NumberOfPassengers', 'NumberOfSegments') THEN 'bin'
            ELSE 'top'
        END AS kind,
        CASE WHEN kind = 'bin' THEN value::bigint END AS number
    FROM (SELECT COLUMNS(* EXCLUDE (UniqueId))::varchar FROM enriched) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
),
bucketed AS (
    SELECT
        column_name,
        kind,
        CASE kind
            WHEN 'null' THEN ''
            WHEN 'month' THEN value[:7]
            WHEN 'bin' THEN (10 * (number - min(number) OVER own) // (max(number) OVER own - min(number) OVER own + 1))::varchar
            ELSE value
        END AS bucket
    FROM cells
    WINDOW own AS (PARTITION BY column_name)
)
SELECT column_name, kind, bucket, count(*) AS row_count
FROM bucketed
GROUP BY column_name, kind, bucket
QUALIFY kind != 'top' OR row_number() OVER (PARTITION BY column_name, kind ORDER BY count(*) DESC, bucket) <= 10
