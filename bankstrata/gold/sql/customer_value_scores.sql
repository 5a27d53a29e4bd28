WITH customers AS (
    SELECT customer_id, max(event_time) AS last_time, count(*) AS transactions,
        sum(amount::DECIMAL(28, 2)) AS spent, count(*) OVER () AS n
    FROM ({{clean_transactions}})
    GROUP BY customer_id)
SELECT customer_id, last_time, transactions, spent::DOUBLE AS total_amount,
    (1 + 5 * (rank() OVER (ORDER BY last_time) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INT AS spend_score
FROM customers
