WITH backlog AS (
    SELECT * FROM (
        FROM bronze_transactions
        UNION ALL BY NAME
        SELECT * EXCLUDE (msg_timestamp, msg_partition, msg_offset), msg_timestamp AS ingestion_time
        FROM ({{decoded_transactions}}))
    WHERE coalesce(ingestion_time > {{watermark trans_bronze_to_silver}}, true)),
silver AS (
    FROM silver_transactions
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2026-02-23' AS processed_timestamp
    FROM ({{first_transaction_arrivals backlog}})),
updates AS (
    SELECT customer_id, processed_timestamp FROM silver_customers
    UNION ALL
    SELECT customer_id, TIMESTAMP '2026-02-23' FROM (
        FROM bronze_customers
        UNION ALL BY NAME SELECT *, msg_timestamp AS ingestion_time FROM ({{decoded_updates}}))
    WHERE {{valid_update}}
        AND coalesce(ingestion_time > {{watermark cust_bronze_to_silver}}, true)),
known AS (
    SELECT customer_id FROM customer_dim
    UNION
    SELECT customer_id FROM updates
    WHERE coalesce(processed_timestamp > {{watermark cust_silver_to_wh}}, true)),
first_loaded AS (
    SELECT *, {{parsed_time event_timestamp}} AS event_time FROM silver
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY processed_timestamp) = 1)
SELECT event_time::DATE AS event_date, count(*) AS transactions,
    count(DISTINCT customer_id) AS customers, sum(amount) AS total_amount,
    count(DISTINCT customer_id) FILTER (customer_id NOT IN (FROM known)) AS unknown_customers
FROM first_loaded
WHERE amount > 0 AND isfinite(amount) AND event_time IS NOT NULL
GROUP BY event_date
