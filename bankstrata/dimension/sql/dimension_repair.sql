WITH starts AS (
    SELECT * FROM customer_dim
    QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id, effective_from)),
versions AS (
    SELECT * FROM starts s
    QUALIFY lag({{attributes s}}) OVER (PARTITION BY customer_id ORDER BY effective_from)
        IS DISTINCT FROM {{attributes s}})
SELECT * REPLACE (
    lead(effective_from) OVER turn AS effective_to,
    lead(effective_from) OVER turn IS NULL AS is_current)
FROM versions
WINDOW turn AS (PARTITION BY customer_id ORDER BY effective_from)
