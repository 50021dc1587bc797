SELECT
    *,
    coalesce(sum(transaction_count) OVER (
        PARTITION BY OriginCountry ORDER BY booking_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0) / 28 AS trailing_mean,
    CASE
        WHEN booking_date < min(booking_date) OVER (PARTITION BY OriginCountry) + 28 THEN 'none'
        WHEN transaction_count >= 10 AND transaction_count > 2 * trailing_mean THEN 'spike'
        WHEN trailing_mean >= 10 AND transaction_count < trailing_mean / 2 THEN 'drop'
        ELSE 'none'
    END AS alert
FROM ${daily_bookings}
