WITH source_lines AS (SELECT * FROM booking_feed),
records AS (
    SELECT
        object_key, record, count(*) OVER (PARTITION BY object_key) AS file_records,
        ['UniqueId', 'TransactionDateUTC', 'Itinerary', 'OriginAirportCode', 'DestinationAirportCode', 'OneWayOrReturn', 'Segment'] AS declared
    FROM ${judged_lines}
    WHERE record IS NOT NULL
),
fields AS (SELECT *, unnest(list_distinct(declared || json_keys(record))) AS field_name FROM records)
SELECT
    object_key,
    field_name,
    CASE
        WHEN NOT list_contains(declared, field_name) THEN 'added'
        WHEN NOT list_contains(json_keys(record), field_name) THEN 'missing'
        WHEN json_type(record, '$.' || field_name) NOT IN ('NULL', if(field_name = 'Segment', 'ARRAY', 'VARCHAR')) THEN 'retyped'
    END AS drift,
    count(*) AS records,
    file_records
FROM fields
WHERE drift IS NOT NULL
GROUP BY object_key, field_name, drift, file_records
