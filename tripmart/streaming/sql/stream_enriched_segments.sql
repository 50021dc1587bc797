WITH source_bookings AS ${stream_ingest},
countries AS (SELECT DISTINCT AirportCode, CountryName FROM airports)
SELECT
    object_key, line_no, element_no::int AS element_no,
    UniqueId, TransactionDateUTC, OriginAirportCode, DestinationAirportCode, Itinerary, OneWayOrReturn,
    DepartureAirportCode, ArrivalAirportCode, SegmentNumber, LegNumber, NumberOfPassengers,
    origin.CountryName AS OriginCountry,
    destination.CountryName AS DestinationCountry,
    CASE WHEN origin.CountryName = destination.CountryName THEN 'Domestic' ELSE 'International' END AS JourneyType
FROM ${segment_rows}
LEFT JOIN countries AS origin ON origin.AirportCode = OriginAirportCode
LEFT JOIN countries AS destination ON destination.AirportCode = DestinationAirportCode
