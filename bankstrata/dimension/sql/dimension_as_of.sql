SELECT as_of, customer_id, customer_name, email, phone, city, risk_rating, customer_sk,
    effective_from, effective_to
FROM generate_series(TIMESTAMP '2025-08-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) instants(as_of)
JOIN customer_dim ON effective_from <= as_of AND as_of < coalesce(effective_to, 'infinity')
QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY as_of, customer_id)
