SELECT
    OriginCountry,
    (row_number() OVER (
        PARTITION BY OriginCountry ORDER BY count(DISTINCT UniqueId) DESC, OriginAirportCode, DestinationAirportCode
    ))::int AS route_rank,
    OriginAirportCode,
    DestinationAirportCode,
    count(DISTINCT UniqueId) AS transaction_count
FROM ${int_transactions_enriched}
WHERE UniqueId IS NOT NULL AND OriginAirportCode IS NOT NULL AND DestinationAirportCode IS NOT NULL
GROUP BY OriginCountry, OriginAirportCode, DestinationAirportCode
QUALIFY route_rank <= 5
