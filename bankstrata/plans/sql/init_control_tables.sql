WITH seeds AS (
    SELECT unnest(['trans_bronze_to_silver', 'cust_bronze_to_silver', 'cust_silver_to_wh']) AS job_name,
        TIMESTAMP '1900-01-01', 'SUCCESS', TIMESTAMP '2026-02-23')
SELECT 'existing' AS store, * FROM job_watermarks
UNION ALL
SELECT 'existing', * FROM seeds WHERE job_name NOT IN (SELECT job_name FROM job_watermarks)
UNION ALL
SELECT 'empty', * FROM seeds
