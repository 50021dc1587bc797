-- Each route with its flights, counted with and without repeated segments.
SELECT DepartureAirportCode AS src, ArrivalAirportCode AS dst, sum(copies)::bigint AS flights, count(*) AS distinct_flights
FROM (SELECT *, count(*) AS copies FROM ${stg_transactions} GROUP BY ALL)
WHERE src != '' AND dst != '' AND src != dst
GROUP BY src, dst
