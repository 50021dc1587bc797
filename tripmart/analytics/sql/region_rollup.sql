SELECT
    CASE grouping(Region, CountryName) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'total' END AS grain,
    Region,
    CountryName,
    count(DISTINCT UniqueId) AS transaction_count,
    count(DISTINCT OriginAirportCode) AS origin_airports
FROM ${stg_transactions} LEFT JOIN airports ON AirportCode = OriginAirportCode
GROUP BY ROLLUP (Region, CountryName)
