WITH span AS (
    SELECT min(ingestion_time) AS starts,
        coalesce({{watermark trans_bronze_to_silver}}, 'infinity') AS ends
    FROM bronze_transactions),
in_bronze AS (
    SELECT transaction_id, count(*) AS n FROM bronze_transactions
    JOIN span ON ingestion_time BETWEEN starts AND ends
    WHERE {{valid_transaction}} GROUP BY ALL),
in_silver AS (
    SELECT transaction_id, count(*) AS n, count(starts) AS in_span FROM silver_transactions
    LEFT JOIN span ON ingestion_time BETWEEN starts AND ends GROUP BY ALL)
SELECT transaction_id, CASE
        WHEN s.n IS NULL THEN 'missing_in_silver' WHEN b.n IS NULL THEN 'missing_in_bronze'
        WHEN s.n > 1 THEN 'repeated_in_silver' END AS problem,
    coalesce(b.n, 0) AS bronze_rows, coalesce(s.n, 0) AS silver_rows
FROM in_bronze b FULL JOIN in_silver s USING (transaction_id)
WHERE (b.n > 0 OR s.in_span > 0) AND problem IS NOT NULL
