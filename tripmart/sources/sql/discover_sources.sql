SELECT *, count(*) OVER (PARTITION BY table_name) AS same_name_files
FROM (
    SELECT
        object_key,
        octet_length(body) AS size_bytes,
        lower(replace(string_split(object_key, '/')[-1], '.json', '')) AS table_name
    FROM booking_uploads
    WHERE ends_with(object_key, '.json')
)
