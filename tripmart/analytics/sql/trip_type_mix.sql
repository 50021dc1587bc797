SELECT
    OriginCountry,
    JourneyType,
    count(DISTINCT UniqueId) FILTER (label = 'one way') AS one_way,
    count(DISTINCT UniqueId) FILTER (label = 'return') AS return_trips,
    count(DISTINCT UniqueId) FILTER (label IS NULL OR label NOT IN ('one way', 'return')) AS unknown_type,
    return_trips / nullif(one_way + return_trips, 0) AS return_share
FROM (SELECT *, lower(trim(OneWayOrReturn, ' ')) AS label FROM ${int_transactions_enriched})
GROUP BY OriginCountry, JourneyType
