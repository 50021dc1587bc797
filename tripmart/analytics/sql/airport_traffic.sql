WITH segments AS (SELECT DISTINCT * FROM ${stg_transactions}),
visits AS (
    SELECT DepartureAirportCode AS AirportCode, true AS departs, NumberOfPassengers, ArrivalAirportCode AS other FROM segments
    UNION ALL SELECT ArrivalAirportCode, false, NumberOfPassengers, NULL FROM segments
)
SELECT
    AirportCode,
    count(*) FILTER (departs) AS departures,
    count(*) FILTER (NOT departs) AS arrivals,
    coalesce(sum(NumberOfPassengers) FILTER (departs AND NumberOfPassengers >= 1), 0)::bigint AS passengers_out,
    coalesce(sum(NumberOfPassengers) FILTER (NOT departs AND NumberOfPassengers >= 1), 0)::bigint AS passengers_in,
    count(DISTINCT other) FILTER (other != '' AND other != AirportCode) AS destinations
FROM visits
WHERE AirportCode != ''
GROUP BY AirportCode
