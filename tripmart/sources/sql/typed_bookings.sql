-- The booking fields of the relation source_records, with the time of sale parsed.
WITH source_times AS (SELECT *, TransactionDateUTC AS time_text FROM ${booking_texts})
SELECT * EXCLUDE (time_text, parsed_time) REPLACE (parsed_time AS TransactionDateUTC) FROM ${parsed_times}
