WITH days AS (
    SELECT city, event_time::DATE AS spent_on, count(*) AS n, sum(amount) AS spent
    FROM ({{clean_transactions}}) WHERE city IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT city, unnest((
        SELECT generate_series(min(ingestion_time)::DATE, max(ingestion_time)::DATE, INTERVAL 1 DAY)
        FROM silver_transactions))::DATE AS event_date
    FROM (SELECT DISTINCT city FROM days))
SELECT c.city, event_date, coalesce(sum(n) FILTER (spent_on = event_date), 0)::BIGINT AS transactions,
    coalesce(sum(spent) FILTER (spent_on = event_date), 0) AS total_amount,
    coalesce(sum(spent) FILTER (spent_on > event_date - 7), 0) / 7 AS mean_7d,
    total_amount / sum(spent) FILTER (spent_on = event_date - 7) AS week_ratio
FROM calendar c LEFT JOIN days d ON d.city = c.city AND spent_on BETWEEN event_date - 7 AND event_date
GROUP BY c.city, event_date
