WITH profiles AS (
    SELECT customer_id, customer_sk, risk_rating AS profile_risk FROM customer_dim WHERE is_current
    QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id))
SELECT transaction_id, customer_id, event_time, amount,
    if({{rating profile_risk}} = 'HIGH', 10000, 100000) AS amount_limit, customer_sk, profile_risk
FROM ({{first_streamed_events}}) LEFT JOIN profiles USING (customer_id)
WHERE amount > amount_limit
