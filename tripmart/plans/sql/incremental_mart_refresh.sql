WITH source_bookings AS (SELECT * FROM bookings UNION ALL SELECT * FROM ${feed_bookings}),
source_airports AS (SELECT * FROM airports)
SELECT * FROM ${summary_rows}
