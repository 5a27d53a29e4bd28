WITH windows AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, event_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM ({{timely_events}}))
SELECT customer_id, window_start, window_start + INTERVAL 10 MINUTES AS window_end,
    count(*) AS transactions, sum(amount) AS total_amount
FROM windows
GROUP BY customer_id, window_start
HAVING count(*) >= 5
