-- Each element of the segment lists in the relation source_bookings, beside its booking's columns.
WITH lists AS (
    SELECT *, CASE WHEN json_valid(Segment) THEN json_extract(Segment, '$[*]') END AS elements FROM source_bookings
),
unnested AS (
    SELECT * EXCLUDE (elements, Segment), unnest(elements) AS element, generate_subscripts(elements, 1) AS element_no
    FROM lists
),
texts AS (
    SELECT
        * EXCLUDE (element),
        coalesce(element ->> '$.DepartureAirportCode', '') AS DepartureAirportCode,
        coalesce(element ->> '$.ArrivalAirportCode', '') AS ArrivalAirportCode,
        coalesce(element ->> '$.SegmentNumber', '') AS segment_text,
        coalesce(element ->> '$.LegNumber', '') AS leg_text,
        coalesce(element ->> '$.NumberOfPassengers', '') AS passenger_text
    FROM unnested
)
SELECT
    *,
    CASE WHEN regexp_full_match(segment_text, '[+-]?[0-9]+') THEN try_cast(segment_text AS int) END AS SegmentNumber,
    CASE WHEN regexp_full_match(leg_text, '[+-]?[0-9]+') THEN try_cast(leg_text AS int) END AS LegNumber,
    CASE WHEN regexp_full_match(passenger_text, '[+-]?[0-9]+') THEN try_cast(passenger_text AS int) END AS NumberOfPassengers
FROM texts
