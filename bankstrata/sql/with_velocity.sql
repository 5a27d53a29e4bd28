SELECT *, count(*) OVER span AS span_count, sum(amount) OVER span AS span_amount FROM $1
WINDOW span AS (
    PARTITION BY customer_id ORDER BY event_time
    RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND CURRENT ROW)
