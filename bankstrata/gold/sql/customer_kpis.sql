WITH clean AS ({{clean_transactions}}),
favourites AS (
    SELECT customer_id, channel AS top_channel FROM clean WHERE channel IS NOT NULL
    GROUP BY customer_id, channel
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, channel) = 1)
SELECT customer_id, count(*) AS transactions, sum(amount) AS total_amount, avg(amount) AS mean_amount,
    max(amount) AS max_amount, min(event_time) AS first_time, max(event_time) AS last_time,
    count(DISTINCT event_time::DATE) AS active_days, count(DISTINCT account_id) AS accounts,
    (DATE '2025-12-23' - max(event_time)::DATE)::INT AS recency_days, top_channel
FROM clean LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id, top_channel
