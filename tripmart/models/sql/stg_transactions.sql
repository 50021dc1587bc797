WITH source_bookings AS (SELECT * FROM bookings)
SELECT * FROM ${staged_rows}
