WITH updates AS (
    SELECT *, {{parsed_time update_timestamp}} AS update_time FROM silver_customers
    WHERE update_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, update_time
        ORDER BY processed_timestamp DESC, update_timestamp DESC) = 1),
versions AS (
    SELECT * FROM updates u
    QUALIFY lag({{attributes u}}) OVER (PARTITION BY customer_id ORDER BY update_time)
        IS DISTINCT FROM {{attributes u}})
SELECT customer_id, customer_name, email, phone, city, risk_rating,
    row_number() OVER turn AS version_no, update_time AS effective_from,
    lead(update_time) OVER turn AS effective_to, effective_to IS NULL AS is_current
FROM versions
WINDOW turn AS (PARTITION BY customer_id ORDER BY update_time)
