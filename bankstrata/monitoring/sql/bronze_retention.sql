WITH stored AS (
    SELECT 'transactions' AS feed, year, month, day,
           ingestion_time <= {{watermark trans_bronze_to_silver}} AS is_read
    FROM bronze_transactions
    UNION ALL
    SELECT 'customers', year, month, day, ingestion_time <= {{watermark cust_bronze_to_silver}}
    FROM bronze_customers
)
SELECT feed, year, month, day, count(*) AS row_count,
       count(*) FILTER (WHERE is_read IS NOT TRUE) AS unread_rows,
       CASE WHEN (year, month, day) >= (2026, 1, 24) THEN 'keep'
            WHEN unread_rows > 0 THEN 'hold' ELSE 'expire' END AS verdict
FROM stored
GROUP BY feed, year, month, day
