-- Distinct booking ids per origin country and day.
SELECT OriginCountry, TransactionDateUTC::date AS booking_date, count(DISTINCT UniqueId) AS transaction_count
FROM ${int_transactions_enriched}
WHERE UniqueId IS NOT NULL AND TransactionDateUTC IS NOT NULL
GROUP BY ALL
