WITH source_texts AS ${quote_texts}
SELECT * FROM (SELECT place AS record_no, column_name, text_value FROM ${stripped_texts}) PIVOT (
    max(text_value) FOR column_name IN (
        'booking_ref', 'quoted_at', 'expires_at', 'travel_date', 'ticketed_at', 'valid_from', 'promo_day', 'remarks',
        'agent_language', 'voucher'
    )
)
