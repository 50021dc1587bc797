WITH source_bookings AS MATERIALIZED (SELECT *, row_number() OVER () AS booking FROM (SELECT DISTINCT * FROM bookings)),
ordered AS (
    SELECT *, row_number() OVER trip AS nth, lag(ArrivalAirportCode) OVER trip AS arrived_from
    FROM ${segment_rows}
    WINDOW trip AS (PARTITION BY booking ORDER BY SegmentNumber NULLS LAST, element_no)
)
SELECT
    UniqueId, TransactionDateUTC, Itinerary,
    count(*)::int AS segment_count,
    bool_and(SegmentNumber IS NOT DISTINCT FROM nth) AS numbering_ok,
    bool_and(nth = 1 OR arrived_from = DepartureAirportCode) AS connected,
    arg_min(DepartureAirportCode, nth) IS NOT DISTINCT FROM OriginAirportCode AS starts_at_origin,
    (arg_min(DepartureAirportCode, nth) || '-' || string_agg(ArrivalAirportCode, '-' ORDER BY nth)) IS NOT DISTINCT FROM Itinerary
        AS itinerary_ok
FROM ordered
GROUP BY booking, UniqueId, TransactionDateUTC, Itinerary, OriginAirportCode
HAVING NOT (numbering_ok AND connected AND starts_at_origin AND itinerary_ok)
