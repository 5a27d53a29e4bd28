WITH streamed AS (
    SELECT customer_id, customer_name, email, phone, city, risk_rating, update_time, 'stream' AS origin
    FROM ({{streamed_updates}})
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY update_time DESC, msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1)
SELECT * FROM streamed
UNION ALL
SELECT customer_id, customer_name, email, phone, city, risk_rating, NULL, 'dimension'
FROM customer_dim
WHERE is_current AND customer_id NOT IN (SELECT customer_id FROM streamed)
QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id)
