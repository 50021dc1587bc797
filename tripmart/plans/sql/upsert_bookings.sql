WITH winners AS (SELECT * EXCLUDE (arrived_at, n_records) FROM ${stream_latest_booking})
SELECT *, if(EXISTS (SELECT 1 FROM bookings WHERE bookings.UniqueId = winners.UniqueId), 'updated', 'inserted') AS action
FROM winners
UNION ALL
SELECT *, 'kept' FROM bookings ANTI JOIN winners USING (UniqueId)
