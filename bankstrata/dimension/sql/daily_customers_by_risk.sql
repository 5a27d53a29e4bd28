WITH dates AS (
    SELECT unnest(generate_series(DATE '2025-07-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS midnight),
holding AS (
    SELECT midnight, customer_id, {{rating risk_rating}} AS rating
    FROM dates
    JOIN customer_dim ON effective_from <= midnight AND midnight < coalesce(effective_to, 'infinity')
    QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY midnight, customer_id))
SELECT midnight::DATE AS snapshot_date, rating, count(customer_id) AS customers
FROM (SELECT midnight, unnest(['LOW', 'MEDIUM', 'HIGH', 'UNKNOWN']) AS rating FROM dates)
LEFT JOIN holding USING (midnight, rating)
GROUP BY ALL
