WITH days AS (
    SELECT feed, ingestion_time::DATE AS ingestion_date, count(*) AS row_count
    FROM (
        SELECT 'transactions' AS feed, ingestion_time FROM bronze_transactions
        UNION ALL SELECT 'customers', ingestion_time FROM bronze_customers)
    GROUP BY ALL),
calendar AS (
    SELECT feed, unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))
        ::DATE AS ingestion_date
    FROM (
        SELECT feed, ingestion_date FROM days
        UNION ALL SELECT unnest(['transactions', 'customers']), max(ingestion_date) FROM days)
    GROUP BY feed),
compared AS (
    SELECT feed, ingestion_date, coalesce(days.row_count, 0) AS row_count,
        median(coalesce(days.row_count, 0)) OVER (
            PARTITION BY feed, dayofweek(ingestion_date) ORDER BY ingestion_date
            ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS usual_rows
    FROM calendar LEFT JOIN days USING (feed, ingestion_date))
SELECT *, CASE
    WHEN row_count = 0 THEN 'silent'
    WHEN usual_rows IS NULL THEN 'no_history'
    WHEN row_count * 2 < usual_rows THEN 'low'
    WHEN row_count > usual_rows * 2 THEN 'high'
    ELSE 'usual' END AS verdict
FROM compared
