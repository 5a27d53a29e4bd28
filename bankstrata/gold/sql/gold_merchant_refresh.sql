SELECT event_time::DATE AS event_date, merchant, count(*) AS transactions,
    count(DISTINCT customer_id) AS customers, sum(amount) AS total_amount,
    if(max(processed_timestamp) < TIMESTAMP '2025-12-01 15:00:00', 1, 2) AS last_refresh
FROM ({{clean_transactions}})
GROUP BY event_date, merchant
