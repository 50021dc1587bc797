WITH staging AS (
    SELECT model, sum(failures)::bigint AS failures FROM ${check_report} GROUP BY model
),
sizes AS (
    SELECT 'stg_locations' AS model, 'staging' AS layer, count(*) AS row_count FROM airports
    UNION ALL SELECT 'stg_transactions', 'staging', count(*) FROM ${stg_transactions}
    UNION ALL SELECT 'int_transactions_enriched', 'intermediate', count(*) FROM ${int_transactions_enriched}
    UNION ALL SELECT 'mart_transactions_summary', 'marts', count(*) FROM ${mart_transactions_summary}
)
SELECT
    model,
    layer,
    CASE
        WHEN layer = 'staging' THEN if(failures = 0, 'passed', 'failed')
        ELSE if(sum(failures) OVER () = 0, 'published', 'skipped')
    END AS status,
    failures,
    if(status = 'skipped', NULL, row_count) AS row_count
FROM sizes LEFT JOIN staging USING (model)
