SELECT * EXCLUDE (arrived_at, line, is_bad, is_record) FROM ${feed_lines} WHERE is_record
