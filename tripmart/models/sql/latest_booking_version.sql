SELECT *, count(*) OVER (PARTITION BY UniqueId) AS n_records
FROM bookings
WHERE UniqueId != ''
QUALIFY row_number() OVER (
    PARTITION BY UniqueId
    ORDER BY TransactionDateUTC DESC NULLS LAST, Itinerary DESC NULLS LAST, OriginAirportCode DESC NULLS LAST,
        DestinationAirportCode DESC NULLS LAST, OneWayOrReturn DESC NULLS LAST, Segment DESC NULLS LAST
) = 1
