WITH arrivals AS (
    SELECT 'transactions' AS feed, ingestion_time, {{valid_transaction}} AS is_valid,
        [transaction_id] AS event
    FROM bronze_transactions
    UNION ALL
    SELECT 'customers', ingestion_time, {{valid_update}}, [customer_id, update_timestamp]
    FROM bronze_customers)
SELECT feed, ingestion_time::DATE AS ingestion_date, count(*) AS records_read,
    count(*) FILTER (NOT is_valid) AS records_rejected,
    count(*) FILTER (is_valid) - count(DISTINCT event) FILTER (is_valid) AS records_duplicates,
    count(DISTINCT event) FILTER (is_valid) AS records_written,
    records_rejected / records_read AS reject_rate, max(ingestion_time) AS watermark_after
FROM arrivals
GROUP BY feed, ingestion_date
