-- The relation source_records with the seven booking fields of its column record, as text.
SELECT
    * EXCLUDE (record),
    record ->> '$.UniqueId' AS UniqueId,
    record ->> '$.TransactionDateUTC' AS TransactionDateUTC,
    record ->> '$.Itinerary' AS Itinerary,
    record ->> '$.OriginAirportCode' AS OriginAirportCode,
    record ->> '$.DestinationAirportCode' AS DestinationAirportCode,
    record ->> '$.OneWayOrReturn' AS OneWayOrReturn,
    record ->> '$.Segment' AS Segment
FROM source_records
