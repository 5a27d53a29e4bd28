SELECT transaction_id, customer_id, event_time, amount, count(*) OVER history AS history_count,
    avg(amount) OVER history AS history_mean, amount > 100000 AS over_limit,
    history_count >= 5 AND cents * history_count > 5 * sum(cents) OVER history AS over_usual
FROM (SELECT *, (amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents FROM ({{clean_transactions}}))
WINDOW history AS (
    PARTITION BY customer_id ORDER BY event_time
    RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY over_limit OR over_usual
