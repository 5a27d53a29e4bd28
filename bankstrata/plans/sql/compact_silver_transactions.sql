SELECT * FROM silver_transactions
QUALIFY processed_timestamp = min(processed_timestamp) OVER (PARTITION BY transaction_id)
