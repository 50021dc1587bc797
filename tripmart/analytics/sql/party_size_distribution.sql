WITH parties AS (
    SELECT OriginCountry, max(NumberOfPassengers) AS party
    FROM ${int_transactions_enriched}
    WHERE UniqueId != '' AND NumberOfPassengers >= 1
    GROUP BY OriginCountry, UniqueId
),
sorted AS (
    SELECT OriginCountry, count(*) AS n, avg(party) AS mean_size, list(party ORDER BY party) AS sizes FROM parties GROUP BY OriginCountry
)
SELECT
    OriginCountry, n AS transaction_count, mean_size,
    sizes[(50 * n + 99) // 100] AS p50, sizes[(90 * n + 99) // 100] AS p90, sizes[(99 * n + 99) // 100] AS p99, sizes[n] AS max_size
FROM sorted
