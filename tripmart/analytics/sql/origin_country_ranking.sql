SELECT OriginCountry, count(*) AS transaction_count FROM ${int_transactions_enriched} GROUP BY 1 ORDER BY 2 DESC, 1
