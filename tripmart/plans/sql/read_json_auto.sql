WITH source_records AS (SELECT * EXCLUDE (layout) FROM ${uploaded_records})
SELECT * FROM ${typed_bookings}
