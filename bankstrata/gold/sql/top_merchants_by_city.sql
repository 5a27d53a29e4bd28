WITH merchants AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, city, merchant,
        count(*) AS transactions, sum(amount) AS total_amount
    FROM ({{clean_transactions}})
    WHERE city <> '' AND merchant <> ''
    GROUP BY ALL)
SELECT month_start, city,
    row_number() OVER (PARTITION BY month_start, city ORDER BY transactions DESC, merchant)::INT
        AS merchant_rank,
    merchant, transactions, total_amount,
    transactions / sum(transactions) OVER (PARTITION BY month_start, city) AS share
FROM merchants
QUALIFY merchant_rank <= 10
