WITH clean AS ({{clean_transactions}})
SELECT transaction_id, customer_id, event_time, span_count, span_amount
FROM ({{with_velocity clean}})
WHERE span_count >= 5
