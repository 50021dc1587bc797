SELECT *, transaction_count / nullif(sum(transaction_count) OVER (PARTITION BY OriginCountry), 0) AS share_of_origin
FROM (
    SELECT
        OriginCountry,
        DestinationCountry,
        count(DISTINCT UniqueId) AS transaction_count,
        coalesce(sum(NumberOfPassengers) FILTER (NumberOfPassengers >= 1), 0)::bigint AS passenger_segments
    FROM ${int_transactions_enriched}
    GROUP BY OriginCountry, DestinationCountry
)
