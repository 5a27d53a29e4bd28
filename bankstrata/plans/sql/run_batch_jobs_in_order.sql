WITH updates AS ({{waiting_updates}}),
silver AS (
    SELECT customer_id, processed_timestamp FROM silver_customers
    UNION ALL
    SELECT customer_id, TIMESTAMP '2026-02-23' FROM updates
    WHERE {{valid_update}} GROUP BY customer_id, update_timestamp),
first_pass AS (
    SELECT 'trans_bronze_to_silver' AS job_name, count(*) AS n_read,
        count(*) FILTER (NOT {{valid_transaction}}) AS rejected,
        count(DISTINCT transaction_id) FILTER ({{valid_transaction}}) AS written,
        coalesce(max(ingestion_time), {{watermark trans_bronze_to_silver}}) AS watermark_after
    FROM ({{waiting_transactions}})
    UNION ALL
    SELECT 'cust_bronze_to_silver', count(*), count(*) FILTER (NOT {{valid_update}}),
        count(DISTINCT [customer_id, update_timestamp]) FILTER ({{valid_update}}),
        coalesce(max(ingestion_time), {{watermark cust_bronze_to_silver}})
    FROM updates
    UNION ALL
    SELECT 'cust_silver_to_wh', count(*), 0, count(DISTINCT customer_id),
        coalesce(max(processed_timestamp), {{watermark cust_silver_to_wh}})
    FROM silver WHERE coalesce(processed_timestamp > {{watermark cust_silver_to_wh}}, true))
SELECT 1 AS pass_no, job_name, 'SUCCESS' AS status, n_read AS records_read,
    rejected AS records_rejected, n_read - rejected - written AS records_duplicates,
    written AS records_written, watermark_after
FROM first_pass
UNION ALL
SELECT 2, job_name, 'SUCCESS', 0, 0, 0, 0, watermark_after FROM first_pass
