WITH uses AS (
    SELECT *, count(DISTINCT customer_id) OVER (
        PARTITION BY device_id ORDER BY event_time
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS in_a_day
    FROM ({{clean_transactions}}) WHERE device_id <> '')
SELECT device_id, count(DISTINCT customer_id) AS customers, count(*) AS transactions,
    max(in_a_day) AS peak_customers, min(event_time) AS first_used, max(event_time) AS last_used
FROM uses
GROUP BY device_id
HAVING customers > 1
