WITH staged AS ${stg_transactions},
layers AS (
    SELECT 'raw' AS layer, TransactionDateUTC, UniqueId FROM bookings
    UNION ALL SELECT 'dropped', TransactionDateUTC, UniqueId FROM ${dropped_bookings}
    UNION ALL SELECT 'staged', TransactionDateUTC, UniqueId FROM staged
    UNION ALL SELECT 'joined', TransactionDateUTC, UniqueId FROM staged
        LEFT JOIN airports AS origin ON origin.AirportCode = OriginAirportCode
        LEFT JOIN airports AS destination ON destination.AirportCode = DestinationAirportCode
    UNION ALL SELECT 'enriched', TransactionDateUTC, UniqueId FROM ${int_transactions_enriched}
)
SELECT
    date_trunc('month', TransactionDateUTC)::date AS booking_month,
    count(*) FILTER (layer = 'raw') AS raw_rows,
    count(*) FILTER (layer = 'dropped') AS dropped_rows,
    count(*) FILTER (layer = 'staged') AS staged_rows,
    count(*) FILTER (layer = 'joined') AS joined_rows,
    count(*) FILTER (layer = 'enriched') AS enriched_rows,
    count(DISTINCT UniqueId) FILTER (layer = 'enriched') AS enriched_bookings
FROM layers
GROUP BY booking_month
