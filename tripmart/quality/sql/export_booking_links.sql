WITH source_lines AS (SELECT * FROM export_lines),
referring AS (SELECT object_key, nullif(record ->> '$.BookingId', '') AS id FROM ${judged_lines} WHERE record IS NOT NULL),
judged AS (SELECT *, EXISTS (SELECT 1 FROM bookings WHERE UniqueId = id) AS is_stored FROM referring)
SELECT
    object_key,
    count(*) AS records,
    count(*) FILTER (id IS NULL) AS records_without_id,
    count(id) FILTER (is_stored) AS linked_records,
    count(id) FILTER (NOT is_stored) AS orphan_records,
    count(DISTINCT id) FILTER (is_stored) AS linked_ids,
    count(DISTINCT id) FILTER (NOT is_stored) AS orphan_ids,
    min(id) FILTER (NOT is_stored) AS first_orphan_id
FROM judged
GROUP BY object_key
