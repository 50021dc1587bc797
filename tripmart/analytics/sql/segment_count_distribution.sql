SELECT NumberOfSegments AS num_segments, count(*) AS transaction_count FROM ${int_transactions_enriched} GROUP BY 1 ORDER BY 1
