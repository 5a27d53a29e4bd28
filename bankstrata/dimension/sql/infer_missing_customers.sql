SELECT (SELECT coalesce(max(customer_sk), 0) FROM customer_dim)
        + row_number() OVER (ORDER BY customer_id) AS customer_sk,
    customer_id, NULL::TEXT AS customer_name, NULL::TEXT AS email, NULL::TEXT AS phone,
    NULL::TEXT AS city, NULL::TEXT AS risk_rating, min(event_time) AS effective_from,
    NULL::TIMESTAMP AS effective_to, true AS is_current, TIMESTAMP '2026-02-23' AS created_at
FROM ({{clean_transactions}})
WHERE customer_id NOT IN (SELECT customer_id FROM customer_dim)
GROUP BY customer_id
