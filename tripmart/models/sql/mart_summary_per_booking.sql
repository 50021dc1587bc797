SELECT summary.* REPLACE (per_booking.mean AS AverageSegmentsPerTransaction)
FROM ${mart_transactions_summary} AS summary
LEFT JOIN (
    SELECT OriginCountry, avg(NumberOfSegments) AS mean
    FROM (SELECT DISTINCT OriginCountry, UniqueId, NumberOfSegments FROM ${int_transactions_enriched})
    WHERE UniqueId IS NOT NULL
    GROUP BY OriginCountry
) AS per_booking ON per_booking.OriginCountry IS NOT DISTINCT FROM summary.OriginCountry
