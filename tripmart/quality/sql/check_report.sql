SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'stg_transactions' AS model, 'UniqueId' AS column_name, 'not_null' AS check_name, count(*) AS failures
    FROM ${stg_transactions} WHERE UniqueId IS NULL
    UNION ALL
    SELECT 'stg_locations', 'AirportCode', 'not_null', count(*) FROM airports WHERE AirportCode IS NULL
    UNION ALL
    SELECT 'stg_locations', 'AirportCode', 'unique', count(*) FROM ${unique_violations} WHERE model = 'stg_locations'
)
