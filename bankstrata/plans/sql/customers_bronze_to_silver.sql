SELECT *, TIMESTAMP '2026-02-23' AS processed_timestamp, 'bronze' AS source_layer
FROM ({{waiting_updates}})
WHERE {{valid_update}}
QUALIFY row_number() OVER (
    PARTITION BY customer_id, update_timestamp
    ORDER BY ingestion_time, customer_name, email, phone, city, risk_rating, year, month, day) = 1
