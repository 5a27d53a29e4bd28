WITH spells AS (
    SELECT *, {{rating risk_rating}} AS rating FROM customer_dim
    QUALIFY lag(rating) OVER (PARTITION BY customer_id ORDER BY effective_from, customer_sk)
        IS DISTINCT FROM rating),
moves AS (
    SELECT customer_id, rating AS from_rating, lead(rating) OVER turn AS to_rating,
        epoch_us(lead(effective_from) OVER turn) - epoch_us(effective_from) AS held
    FROM spells
    WINDOW turn AS (PARTITION BY customer_id ORDER BY effective_from, customer_sk)
    QUALIFY to_rating IS NOT NULL)
SELECT from_rating, to_rating, count(*) AS transitions, count(DISTINCT customer_id) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_rating) AS share,
    avg(held) / 86400e6 AS mean_days_held
FROM moves
GROUP BY from_rating, to_rating
