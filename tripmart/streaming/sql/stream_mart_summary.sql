WITH source_bookings AS ${feed_bookings}, source_airports AS (SELECT * FROM airports)
SELECT * FROM ${summary_rows}
