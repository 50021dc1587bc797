-- The records of the booking feed, with the columns of the raw table.
SELECT * EXCLUDE (object_key, line_no, arrived_at, line, is_bad, is_record) FROM ${feed_lines} WHERE is_record
