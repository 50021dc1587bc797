SELECT * FROM (
    SELECT
        UniqueId, TransactionDateUTC, Itinerary,
        CASE
            WHEN Segment IS NULL THEN 'null'
            WHEN NOT json_valid(Segment) THEN 'invalid_json'
            WHEN json_type(Segment) != 'ARRAY' THEN 'not_array'
            WHEN json_array_length(Segment) = 0 THEN 'empty_array'
        END AS reason
    FROM bookings
)
WHERE reason IS NOT NULL
