WITH months AS (
    SELECT OriginCountry, JourneyType, date_trunc('month', TransactionDateUTC)::date AS booking_month, count(DISTINCT UniqueId) AS transaction_count
    FROM ${int_transactions_enriched}
    WHERE TransactionDateUTC IS NOT NULL
    GROUP BY ALL
)
SELECT
    months.*,
    coalesce(previous.transaction_count, 0) AS previous_count,
    months.transaction_count / nullif(previous.transaction_count, 0) - 1 AS growth,
    (sum(months.transaction_count) OVER (PARTITION BY months.OriginCountry, months.JourneyType ORDER BY months.booking_month))::bigint
        AS running_count
FROM months
LEFT JOIN months AS previous
    ON previous.OriginCountry IS NOT DISTINCT FROM months.OriginCountry
    AND previous.JourneyType = months.JourneyType
    AND previous.booking_month = months.booking_month - INTERVAL 1 MONTH
