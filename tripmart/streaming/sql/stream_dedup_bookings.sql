SELECT * EXCLUDE (line)
FROM (SELECT DISTINCT * EXCLUDE (object_key, line_no, arrived_at, is_bad, is_record) FROM ${feed_lines} WHERE is_record)
