-- The enriched model is rebuilt as of the start and the end of each day, and the two are compared.
WITH days AS (SELECT arrived_at::date AS change_day FROM booking_feed UNION SELECT uploaded_at::date FROM airport_feed),
moments AS (
    SELECT change_day, change_day + days_later AS cutoff, change_type
    FROM days, (VALUES (0, 'removed'), (1, 'added')) AS sides(days_later, change_type)
),
arrived AS MATERIALIZED (SELECT * FROM ${feed_lines} WHERE UniqueId != ''),
lists AS MATERIALIZED ${loadable_airports},
states AS (
    SELECT change_day, change_type, model
    FROM moments, LATERAL (
        WITH winners AS (
            SELECT UniqueId, TransactionDateUTC, Itinerary, OriginAirportCode, DestinationAirportCode, OneWayOrReturn, Segment
            FROM arrived
            WHERE arrived_at < cutoff
            QUALIFY row_number() OVER (PARTITION BY UniqueId ORDER BY arrived_at DESC, object_key DESC, line_no DESC) = 1
        ),
        source_bookings AS (
            SELECT * FROM winners
            UNION ALL
            SELECT * FROM bookings
            WHERE NOT EXISTS (SELECT 1 FROM arrived WHERE arrived.UniqueId = bookings.UniqueId AND arrived_at < cutoff)
        ),
        source_airports AS (
            SELECT AirportCode, CountryName
            FROM (SELECT * FROM lists UNION ALL SELECT '-infinity'::timestamp, * FROM airports)
            WHERE uploaded_at < cutoff
            QUALIFY uploaded_at = max(uploaded_at) OVER ()
        )
        SELECT * FROM ${enriched_rows}
    ) AS model
)
SELECT change_day, change_type, model.* FROM states QUALIFY count(*) OVER (PARTITION BY change_day, model) = 1
