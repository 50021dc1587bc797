SELECT 'stg_transactions' AS model, 'UniqueId' AS column_name, TransactionDateUTC, Itinerary, SegmentNumber, NULL AS CountryName
FROM ${stg_transactions} WHERE UniqueId IS NULL
UNION ALL
SELECT 'stg_locations', 'AirportCode', NULL, NULL, NULL, CountryName FROM airports WHERE AirportCode IS NULL
