WITH marked AS (
    SELECT *, event_time > INTERVAL 30 MINUTES
        + lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) AS after_pause
    FROM ({{timely_events}})),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY event_time) AS pauses
    FROM marked)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS transactions, sum(amount) AS total_amount
FROM numbered
GROUP BY customer_id, pauses
