SELECT feed, processed_timestamp::DATE AS load_date, count(DISTINCT processed_timestamp) AS loads,
    count(*) AS row_count,
    avg(epoch(processed_timestamp - ingestion_time)) AS mean_wait_seconds,
    max(epoch(processed_timestamp - ingestion_time)) AS max_wait_seconds
FROM (
    SELECT 'transactions' AS feed, ingestion_time, processed_timestamp FROM silver_transactions
    UNION ALL SELECT 'customers', ingestion_time, processed_timestamp FROM silver_customers)
GROUP BY ALL
