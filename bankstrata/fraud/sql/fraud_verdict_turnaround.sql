WITH reviews AS (
    SELECT transaction_id, min(labeled_at) AS first_verdict,
        count(DISTINCT is_fraud) = 2 AS is_disputed
    FROM fraud_labels GROUP BY ALL)
SELECT date_trunc('week', ingestion_time)::DATE AS week_start, count(*) AS transactions,
    count(is_fraud) AS reviewed, count(*) FILTER (is_fraud) AS frauds,
    count(*) FILTER (is_disputed) AS disputed,
    avg(epoch(first_verdict - ingestion_time)) / 3600 AS mean_hours,
    max(epoch(first_verdict - ingestion_time)) / 3600 AS max_hours
FROM ({{clean_transactions}})
LEFT JOIN ({{verdicts}}) USING (transaction_id)
LEFT JOIN reviews USING (transaction_id)
GROUP BY ALL
