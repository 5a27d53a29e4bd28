SELECT * FROM $1
WHERE {{valid_transaction}}
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingestion_time, customer_id, account_id, transaction_type, merchant, amount, city,
        risk_rating, device_id, channel, event_timestamp, year, month, day) = 1
