WITH arrivals AS (
    SELECT 'transactions' AS feed, ingestion_time, event_timestamp AS stated FROM bronze_transactions
    UNION ALL
    SELECT 'customers', ingestion_time, update_timestamp FROM bronze_customers),
delays AS (
    SELECT feed, ingestion_time::DATE AS ingestion_date,
        epoch_us(ingestion_time) - epoch_us({{parsed_time stated}}) AS delay
    FROM arrivals)
SELECT feed, ingestion_date, CASE
        WHEN delay IS NULL THEN 'unreadable' WHEN delay < 0 THEN 'future'
        WHEN delay < 60e6 THEN 'under_1m' WHEN delay < 3600e6 THEN 'under_1h'
        WHEN delay < 86400e6 THEN 'under_1d' ELSE 'later' END AS lateness,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY feed, ingestion_date) AS share
FROM delays
GROUP BY feed, ingestion_date, lateness
