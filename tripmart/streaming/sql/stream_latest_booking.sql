SELECT
    UniqueId, TransactionDateUTC, Itinerary, OriginAirportCode, DestinationAirportCode, OneWayOrReturn, Segment, arrived_at,
    count(*) OVER (PARTITION BY UniqueId) AS n_records
FROM ${feed_lines}
WHERE UniqueId != ''
QUALIFY row_number() OVER (PARTITION BY UniqueId ORDER BY arrived_at DESC, object_key DESC, line_no DESC) = 1
