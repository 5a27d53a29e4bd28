SELECT d.* REPLACE (
    if(d.is_current AND c.change_type = 'CHANGED', TIMESTAMP '2026-02-23', d.effective_to) AS effective_to,
    d.is_current AND c.change_type IS NULL AS is_current)
FROM customer_dim d LEFT JOIN $1 c ON c.customer_id = d.customer_id
UNION ALL
SELECT customer_sk, customer_id, customer_name, email, phone, city, risk_rating,
    TIMESTAMP '2026-02-23', NULL, true, TIMESTAMP '2026-02-23'
FROM $1
