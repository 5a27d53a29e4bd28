WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM (
        SELECT customer_id, date_trunc('month', min(effective_from))::DATE AS cohort_month
        FROM customer_dim GROUP BY customer_id))
SELECT cohort_month, date_trunc('week', event_time)::DATE AS week_start, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS active_share
FROM ({{clean_transactions}}) JOIN members USING (customer_id)
GROUP BY cohort_month, week_start, cohort_size
