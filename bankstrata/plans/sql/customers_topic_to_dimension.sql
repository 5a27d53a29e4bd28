WITH staged AS (
    SELECT *, CASE
        WHEN msg_timestamp < '2026-02-14' THEN TIMESTAMP '2026-02-14'
        WHEN msg_timestamp < '2026-02-19' THEN TIMESTAMP '2026-02-19'
        ELSE TIMESTAMP '2026-02-23' END AS run_time
    FROM ({{streamed_updates}})
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, run_time
        ORDER BY update_time DESC, update_timestamp DESC, msg_timestamp,
            customer_name, email, phone, city, risk_rating) = 1),
versions AS (
    SELECT *, lag({{attributes s}}) OVER (PARTITION BY customer_id ORDER BY run_time) AS before
    FROM staged s
    QUALIFY before IS DISTINCT FROM {{attributes s}})
SELECT row_number() OVER (ORDER BY run_time, before IS NOT NULL, customer_id) AS customer_sk,
    customer_id, customer_name, email, phone, city, risk_rating, run_time AS effective_from,
    lead(run_time) OVER (PARTITION BY customer_id ORDER BY run_time) AS effective_to,
    effective_to IS NULL AS is_current, run_time AS created_at
FROM versions
