WITH waiting AS (
    SELECT 'trans_bronze_to_silver' AS job_name, ingestion_time AS arrived FROM bronze_transactions
    UNION ALL SELECT 'cust_bronze_to_silver', ingestion_time FROM bronze_customers
    UNION ALL SELECT 'cust_silver_to_wh', processed_timestamp FROM silver_customers
), jobs AS (
    SELECT job_name, last_processed_timestamp AS watermark
    FROM unnest(['trans_bronze_to_silver', 'cust_bronze_to_silver', 'cust_silver_to_wh']) j(job_name)
    LEFT JOIN job_watermarks USING (job_name)
)
SELECT jobs.job_name, watermark, count(arrived) AS waiting_rows,
       min(arrived) AS oldest_waiting, max(arrived) AS newest_waiting
FROM jobs
LEFT JOIN waiting ON waiting.job_name = jobs.job_name AND (watermark IS NULL OR arrived > watermark)
GROUP BY ALL
