WITH kept AS (SELECT * FROM silver_transactions ANTI JOIN bronze_transactions USING (year, month, day)),
afterwards AS (
    SELECT year, month, day, false AS rebuilt, amount FROM kept
    UNION ALL
    SELECT year, month, day, true, amount FROM ({{first_transaction_arrivals bronze_transactions}})
    WHERE transaction_id NOT IN (SELECT transaction_id FROM kept))
SELECT year, month, day, rebuilt, count(*) AS row_count,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM afterwards
GROUP BY ALL
