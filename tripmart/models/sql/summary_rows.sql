-- The country summary of the relations source_bookings and source_airports.
SELECT
    OriginCountry,
    count(DISTINCT UniqueId) AS TransactionCount,
    count(DISTINCT UniqueId) FILTER (JourneyType = 'Domestic') AS DomesticTransactions,
    count(DISTINCT UniqueId) FILTER (JourneyType = 'International') AS InternationalTransactions,
    avg(NumberOfSegments) AS AverageSegmentsPerTransaction
FROM ${enriched_rows}
GROUP BY OriginCountry
