WITH firsts AS (
    SELECT * FROM ({{clean_transactions}}) WHERE device_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, device_id ORDER BY event_time, transaction_id) = 1),
changes AS (
    SELECT customer_id, effective_from, [coalesce(phone, ''), coalesce(email, '')] AS contact
    FROM customer_dim
    QUALIFY contact <> lag(contact) OVER (PARTITION BY customer_id ORDER BY effective_from, customer_sk))
SELECT transaction_id, customer_id, device_id, event_time, amount, max(effective_from) AS changed_at
FROM firsts JOIN changes USING (customer_id)
WHERE effective_from BETWEEN event_time - INTERVAL 72 HOURS AND event_time
GROUP BY ALL
