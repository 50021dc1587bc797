WITH listed AS (SELECT DISTINCT uploaded_at, AirportCode, CountryName FROM ${loadable_airports}),
records AS (
    SELECT *, (SELECT max(uploaded_at) FROM listed WHERE uploaded_at <= arrived_at) AS list_at
    FROM ${feed_lines}
    WHERE is_record
)
SELECT
    object_key, line_no, arrived_at, UniqueId, OriginAirportCode, DestinationAirportCode,
    origin.CountryName AS OriginCountry,
    destination.CountryName AS DestinationCountry,
    CASE WHEN origin.CountryName = destination.CountryName THEN 'Domestic' ELSE 'International' END AS JourneyType
FROM records
LEFT JOIN listed AS origin ON origin.uploaded_at = list_at AND origin.AirportCode = OriginAirportCode
LEFT JOIN listed AS destination ON destination.uploaded_at = list_at AND destination.AirportCode = DestinationAirportCode
