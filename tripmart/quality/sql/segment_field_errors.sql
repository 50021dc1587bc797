WITH source_bookings AS (SELECT * FROM bookings),
segments AS ${segment_rows},
fields AS (
    SELECT 'DepartureAirportCode' AS field_name, DepartureAirportCode AS raw_text, 1 AS number FROM segments
    UNION ALL SELECT 'ArrivalAirportCode', ArrivalAirportCode, 1 FROM segments
    UNION ALL SELECT 'SegmentNumber', segment_text, SegmentNumber FROM segments
    UNION ALL SELECT 'LegNumber', leg_text, LegNumber FROM segments
    UNION ALL SELECT 'NumberOfPassengers', passenger_text, NumberOfPassengers FROM segments
)
SELECT
    field_name,
    raw_text,
    CASE WHEN raw_text = '' THEN 'missing' WHEN number IS NULL THEN 'unreadable' WHEN number < 1 THEN 'below_one' END AS problem,
    count(*) AS segments
FROM fields
WHERE problem IS NOT NULL
GROUP BY field_name, raw_text, problem
