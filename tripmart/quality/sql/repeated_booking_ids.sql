SELECT
    UniqueId,
    count(*) AS n_records,
    count(DISTINCT (TransactionDateUTC, Itinerary, OriginAirportCode, DestinationAirportCode, OneWayOrReturn, Segment)) AS n_versions,
    count(DISTINCT (OriginAirportCode, DestinationAirportCode)) AS n_routes,
    CASE WHEN n_versions = 1 THEN 'copy' WHEN n_routes = 1 THEN 'amended' ELSE 'clash' END AS kind,
    min(TransactionDateUTC) AS first_time,
    max(TransactionDateUTC) AS last_time
FROM bookings
GROUP BY UniqueId
HAVING count(UniqueId) > 1
