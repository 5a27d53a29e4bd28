WITH placed AS (
    SELECT transaction_type, amount, count(*) OVER (PARTITION BY transaction_type) AS n,
        row_number() OVER (PARTITION BY transaction_type ORDER BY amount) AS place
    FROM ({{clean_transactions}}))
SELECT transaction_type, count(*) AS transactions,
    min(amount) FILTER (place * 100 >= n * 50) AS p50,
    min(amount) FILTER (place * 100 >= n * 90) AS p90,
    min(amount) FILTER (place * 100 >= n * 99) AS p99
FROM placed
GROUP BY transaction_type
