-- The smallest code of a group is smaller than all its neighbours, so only such codes need to be spread.
WITH RECURSIVE routes AS ${booked_routes},
links AS (SELECT src, dst FROM routes UNION SELECT dst, src FROM routes),
reach AS (
    SELECT src AS origin, src AS node FROM links GROUP BY src HAVING src < min(dst)
    UNION
    SELECT origin, dst FROM reach JOIN links ON src = node WHERE dst > origin
)
SELECT node AS AirportCode, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach
GROUP BY node
