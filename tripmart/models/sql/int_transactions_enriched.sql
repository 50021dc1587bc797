WITH source_bookings AS (SELECT * FROM bookings), source_airports AS (SELECT * FROM airports)
SELECT * FROM ${enriched_rows}
