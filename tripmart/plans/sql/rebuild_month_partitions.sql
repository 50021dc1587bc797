WITH source_bookings AS (
    SELECT *, true AS is_old FROM bookings UNION ALL SELECT *, false FROM ${feed_bookings}
)
SELECT
    date_trunc('month', TransactionDateUTC)::date AS booking_month,
    count(*) FILTER (is_old) AS rows_before,
    count(*) AS rows_after,
    rows_after > rows_before AS rewritten
FROM ${segment_rows}
GROUP BY booking_month
