WITH judged AS (
    SELECT *, date_trunc('week', event_time)::DATE AS week_start,
        min(event_time) FILTER (is_fraud) OVER (PARTITION BY customer_id) AS first_fraud
    FROM ({{clean_transactions}}) LEFT JOIN ({{verdicts}}) USING (transaction_id)),
merchants AS (
    SELECT week_start, merchant, count(DISTINCT customer_id) AS customers,
        count(DISTINCT customer_id) FILTER (first_fraud < week_start + INTERVAL 35 DAY) AS victims
    FROM judged
    WHERE merchant <> '' AND event_time < coalesce(first_fraud, 'infinity')
    GROUP BY ALL)
SELECT *, victims / customers / (sum(victims) OVER week / sum(customers) OVER week) AS lift
FROM merchants
WINDOW week AS (PARTITION BY week_start)
QUALIFY victims > 1
