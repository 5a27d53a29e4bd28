SELECT event_time::DATE AS event_date, city, channel, transaction_type, count(*) AS transactions,
    count(DISTINCT customer_id) AS customers, sum(amount) AS total_amount,
    avg(amount) AS mean_amount, max(amount) AS max_amount
FROM ({{clean_transactions}})
GROUP BY ALL
