SELECT t.*, d.customer_sk, d.city AS home_city, d.risk_rating AS profile_risk
FROM $1 t LEFT JOIN customer_dim d
    ON d.customer_id = t.customer_id AND d.effective_from <= t.event_time
    AND t.event_time < coalesce(d.effective_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY d.customer_sk DESC) = 1
