-- The staging model of the relation source_bookings.
SELECT
    UniqueId, TransactionDateUTC, OriginAirportCode, DestinationAirportCode, Itinerary, OneWayOrReturn,
    DepartureAirportCode, ArrivalAirportCode, SegmentNumber, LegNumber, NumberOfPassengers
FROM ${segment_rows}
