-- Every line of the booking feed, with its typed fields if it is a record.
WITH source_lines AS (SELECT * FROM booking_feed),
source_records AS (SELECT *, record IS NOT NULL AS is_record FROM ${judged_lines})
SELECT * FROM ${typed_bookings}
