WITH RECURSIVE routes AS ${booked_routes},
levels AS (
    (SELECT 0 AS flights, [src] AS newest, [src] AS seen FROM routes GROUP BY src ORDER BY sum(routes.flights) DESC, src LIMIT 1)
    UNION ALL
    SELECT levels.flights + 1, list(DISTINCT dst), any_value(seen) || list(DISTINCT dst)
    FROM levels JOIN routes ON list_contains(newest, src) AND NOT list_contains(seen, dst)
    GROUP BY levels.flights
),
reached AS (SELECT unnest(newest) AS node, flights FROM levels)
SELECT
    node AS AirportCode,
    reached.flights,
    (
        SELECT min(src) FROM routes JOIN reached AS nearer ON nearer.node = src
        WHERE dst = nodes.node AND nearer.flights = reached.flights - 1
    ) AS previous_airport
FROM (SELECT src AS node FROM routes UNION SELECT dst FROM routes) AS nodes LEFT JOIN reached USING (node)
