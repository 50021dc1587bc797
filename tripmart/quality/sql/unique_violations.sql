SELECT model, unique_field, count(*) AS n_records
FROM (
    SELECT 'stg_locations' AS model, AirportCode AS unique_field FROM airports
    UNION ALL SELECT 'bookings', UniqueId FROM bookings
)
GROUP BY model, unique_field
HAVING count(unique_field) > 1
