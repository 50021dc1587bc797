SELECT JourneyType, count(*) AS count FROM ${int_transactions_enriched} GROUP BY 1 ORDER BY 1
