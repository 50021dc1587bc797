-- The enriched model of the relations source_bookings and source_airports.
SELECT DISTINCT
    segments.*,
    origin.CountryName AS OriginCountry,
    destination.CountryName AS DestinationCountry,
    count(DISTINCT DepartureAirportCode) OVER (PARTITION BY UniqueId) AS NumberOfSegments,
    CASE WHEN origin.CountryName = destination.CountryName THEN 'Domestic' ELSE 'International' END AS JourneyType
FROM ${staged_rows} AS segments
LEFT JOIN source_airports AS origin ON origin.AirportCode = OriginAirportCode
LEFT JOIN source_airports AS destination ON destination.AirportCode = DestinationAirportCode
