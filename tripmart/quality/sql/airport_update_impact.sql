WITH updated AS (
    WITH source_bookings AS (SELECT * FROM bookings), source_airports AS ${latest_airports}
    SELECT * FROM ${summary_rows}
)
SELECT
    coalesce(stored.OriginCountry, updated.OriginCountry) AS OriginCountry,
    coalesce(stored.TransactionCount, 0) AS total_before,
    coalesce(updated.TransactionCount, 0) AS total_after,
    coalesce(stored.DomesticTransactions, 0) AS domestic_before,
    coalesce(updated.DomesticTransactions, 0) AS domestic_after
FROM ${mart_transactions_summary} AS stored
FULL JOIN updated ON stored.OriginCountry IS NOT DISTINCT FROM updated.OriginCountry
WHERE total_before != total_after OR domestic_before != domestic_after
