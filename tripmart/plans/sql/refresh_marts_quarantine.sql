WITH source_bookings AS (SELECT * FROM bookings WHERE UniqueId IS NOT NULL),
source_airports AS (
    SELECT * FROM airports WHERE AirportCode IS NOT NULL QUALIFY count(*) OVER (PARTITION BY AirportCode) = 1
)
SELECT * FROM ${summary_rows}
