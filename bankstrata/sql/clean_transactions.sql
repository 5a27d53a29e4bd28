SELECT * FROM (
    SELECT *, {{parsed_time event_timestamp}} AS event_time FROM silver_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY processed_timestamp) = 1)
WHERE amount > 0 AND isfinite(amount) AND event_time IS NOT NULL
