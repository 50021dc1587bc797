WITH segments AS (
    SELECT DISTINCT UniqueId, LegNumber, SegmentNumber, DepartureAirportCode, ArrivalAirportCode
    FROM ${stg_transactions}
    WHERE UniqueId != '' AND DepartureAirportCode != '' AND ArrivalAirportCode != ''
)
SELECT
    inbound.ArrivalAirportCode AS AirportCode,
    count(DISTINCT (inbound.UniqueId, inbound.LegNumber, inbound.SegmentNumber)) AS connections,
    count(DISTINCT inbound.UniqueId) AS transaction_count,
    count(DISTINCT (inbound.DepartureAirportCode, onward.ArrivalAirportCode)) AS airport_pairs
FROM segments AS inbound
JOIN segments AS onward
    ON onward.UniqueId = inbound.UniqueId
    AND onward.LegNumber = inbound.LegNumber
    AND onward.SegmentNumber = inbound.SegmentNumber::bigint + 1
    AND onward.DepartureAirportCode = inbound.ArrivalAirportCode
GROUP BY inbound.ArrivalAirportCode
