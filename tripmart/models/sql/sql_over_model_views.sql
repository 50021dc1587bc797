WITH enriched AS ${int_transactions_enriched}
SELECT
    CountryName,
    count(DISTINCT AirportCode) AS listed_airports,
    count(DISTINCT AirportCode) FILTER (AirportCode IN (SELECT DepartureAirportCode FROM enriched)) AS active_airports,
    (SELECT count(*) FROM enriched WHERE OriginCountry = CountryName) AS enriched_rows,
    (SELECT count(DISTINCT UniqueId) FROM enriched WHERE OriginCountry = CountryName) AS TransactionCount
FROM airports
WHERE CountryName IS NOT NULL
GROUP BY CountryName
