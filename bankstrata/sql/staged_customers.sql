SELECT customer_id, customer_name, email, phone, city, risk_rating, update_time AS update_timestamp
FROM ({{waiting_silver_updates}}) w
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY w.update_time DESC, w.processed_timestamp DESC, w.update_timestamp DESC) = 1
