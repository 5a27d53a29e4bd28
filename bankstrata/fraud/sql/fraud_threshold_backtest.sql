WITH clean AS ({{clean_transactions}}),
judged AS (SELECT * FROM ({{with_velocity clean}}) LEFT JOIN ({{verdicts}}) USING (transaction_id)),
candidates AS (
    SELECT 'amount' AS rule_name, unnest([5000, 10000, 25000, 50000, 100000]) AS threshold
    UNION ALL
    SELECT 'velocity', unnest([2, 3, 4, 5, 8]))
SELECT rule_name, threshold, count(transaction_id) AS flagged, count(is_fraud) AS reviewed,
    count(*) FILTER (is_fraud) AS caught, caught / nullif(reviewed, 0) AS precision_rate,
    caught / nullif((SELECT count(*) FROM judged WHERE is_fraud), 0) AS recall_rate
FROM candidates LEFT JOIN judged ON if(rule_name = 'amount', amount > threshold, span_count >= threshold)
GROUP BY rule_name, threshold
