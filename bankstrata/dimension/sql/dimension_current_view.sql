SELECT customer_id, customer_name, email, phone, city, risk_rating, customer_sk, effective_from,
    count(*) OVER history AS versions, min(effective_from) OVER history AS customer_since
FROM customer_dim
WINDOW history AS (PARTITION BY customer_id)
QUALIFY customer_sk = max(customer_sk) FILTER (is_current) OVER history
