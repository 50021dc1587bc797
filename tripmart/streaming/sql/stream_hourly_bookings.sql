SELECT
    date_trunc('hour', TransactionDateUTC) AS hour_start,
    OriginAirportCode,
    count(*) AS records,
    count(*) FILTER (OneWayOrReturn = 'Return') AS return_records
FROM ${feed_lines}
WHERE arrived_at <= TransactionDateUTC + INTERVAL 24 HOUR
GROUP BY hour_start, OriginAirportCode
