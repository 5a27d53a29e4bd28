SELECT * FROM (
    SELECT DISTINCT customer_id, device_id FROM silver_transactions
    WHERE customer_id <> '' AND device_id <> '')
QUALIFY count(*) OVER (PARTITION BY device_id) <= 20
