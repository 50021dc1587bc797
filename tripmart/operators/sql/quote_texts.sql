-- The text columns of the fare quotes, one row per cell.
SELECT 'fare_quotes' AS source, record_no AS place, column_name, text_value
FROM fare_quotes UNPIVOT INCLUDE NULLS (
    text_value FOR column_name IN (
        booking_ref, quoted_at, expires_at, travel_date, ticketed_at, valid_from, promo_day, remarks, agent_language, voucher
    )
)
