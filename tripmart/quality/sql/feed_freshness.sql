SELECT
    date_trunc('hour', arrived_at) AS arrival_hour,
    count(DISTINCT object_key) AS files,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (is_bad) AS bad_lines,
    count(*) FILTER (is_record AND TransactionDateUTC IS NULL) AS no_time,
    count(*) FILTER (arrived_at - INTERVAL 2 HOUR > TransactionDateUTC) AS late_records,
    count(*) FILTER (arrived_at < TransactionDateUTC) AS future_records,
    max(TransactionDateUTC) AS newest_time
FROM ${feed_lines}
GROUP BY arrival_hour
