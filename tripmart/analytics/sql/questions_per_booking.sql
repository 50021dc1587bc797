WITH enriched AS ${int_transactions_enriched}
SELECT 'origin_country' AS question, OriginCountry AS answer, count(DISTINCT UniqueId) AS transaction_count FROM enriched GROUP BY 2
UNION ALL SELECT 'journey_type', JourneyType, count(DISTINCT UniqueId) FROM enriched GROUP BY 2
UNION ALL SELECT 'num_segments', NumberOfSegments::varchar, count(DISTINCT UniqueId) FROM enriched GROUP BY 2
