WITH per_load AS (
    SELECT * FROM ({{waiting_silver_updates}})
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, processed_timestamp
        ORDER BY update_time DESC, update_timestamp DESC) = 1),
opened AS (
    SELECT * FROM ({{classified_customers per_load}}) c
    QUALIFY coalesce(
        lag({{attributes c}}) OVER (PARTITION BY customer_id ORDER BY processed_timestamp)
            <> {{attributes c}},
        change_type <> 'UNCHANGED')),
closings AS (SELECT customer_id, min(processed_timestamp) AS closed_at FROM opened GROUP BY ALL)
SELECT d.* REPLACE (
    coalesce(closed_at, effective_to) AS effective_to, is_current AND closed_at IS NULL AS is_current)
FROM customer_dim d LEFT JOIN closings c ON c.customer_id = d.customer_id AND d.is_current
UNION ALL
SELECT (SELECT coalesce(max(customer_sk), 0) FROM customer_dim)
        + row_number() OVER (ORDER BY processed_timestamp, customer_id),
    customer_id, customer_name, email, phone, city, risk_rating, processed_timestamp,
    lead(processed_timestamp) OVER (PARTITION BY customer_id ORDER BY processed_timestamp) AS ends,
    ends IS NULL, processed_timestamp
FROM opened
