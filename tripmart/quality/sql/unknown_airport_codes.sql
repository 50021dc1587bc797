WITH used AS (
    SELECT code, sum(origin)::bigint AS as_origin, sum(1 - origin)::bigint AS as_destination
    FROM (SELECT OriginAirportCode AS code, 1 AS origin FROM bookings UNION ALL SELECT DestinationAirportCode, 0 FROM bookings)
    WHERE code IS NOT NULL
    GROUP BY code
),
with_country AS (SELECT AirportCode FROM airports WHERE CountryName IS NOT NULL)
SELECT
    code AS AirportCode,
    if(EXISTS (SELECT 1 FROM airports WHERE AirportCode = code), 'no_country', 'unlisted') AS reason,
    as_origin,
    as_destination,
    (SELECT min(w.AirportCode) FROM with_country AS w WHERE upper(trim(w.AirportCode, ' ')) = upper(trim(code, ' '))) AS suggested_code
FROM used
WHERE NOT EXISTS (SELECT 1 FROM with_country AS w WHERE w.AirportCode = code)
