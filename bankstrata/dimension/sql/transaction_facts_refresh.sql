WITH clean AS ({{clean_transactions}}),
placeholders AS (
    SELECT customer_id, (SELECT coalesce(max(customer_sk), 0) FROM customer_dim)
        + row_number() OVER (ORDER BY customer_id) AS placeholder_sk
    FROM (SELECT customer_id FROM clean EXCEPT SELECT customer_id FROM customer_dim))
SELECT transaction_id, customer_id, event_time, amount,
    coalesce(f.customer_sk, placeholder_sk) AS customer_sk, home_city, profile_risk,
    if(coalesce(f.customer_sk, placeholder_sk) IS NULL, 'no_version', 'matched') AS match_status
FROM ({{with_version clean}}) f LEFT JOIN placeholders USING (customer_id)
