WITH source_records AS (SELECT * EXCLUDE (layout) FROM ${uploaded_records} WHERE layout != 'lines')
SELECT * FROM ${booking_texts}
