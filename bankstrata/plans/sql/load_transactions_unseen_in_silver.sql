WITH waiting AS ({{waiting_transactions}})
SELECT *, TIMESTAMP '2026-02-23' AS processed_timestamp, 'bronze' AS source_layer
FROM ({{first_transaction_arrivals waiting}})
WHERE transaction_id NOT IN (SELECT transaction_id FROM silver_transactions)
