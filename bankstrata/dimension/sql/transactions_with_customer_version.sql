WITH clean AS ({{clean_transactions}})
SELECT transaction_id, customer_id, event_time, amount, customer_sk, home_city, profile_risk, CASE
    WHEN customer_sk IS NOT NULL THEN 'matched'
    WHEN customer_id IN (SELECT customer_id FROM customer_dim) THEN 'no_version'
    ELSE 'unknown_customer' END AS match_status
FROM ({{with_version clean}})
