WITH added AS (
    SELECT DISTINCT transaction_id FROM ({{waiting_transactions}}) WHERE {{valid_transaction}}),
loaded AS (SELECT transaction_id FROM silver_transactions UNION ALL FROM added),
first_loads AS (
    FROM silver_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY processed_timestamp) = 1),
rebuilt AS (
    SELECT transaction_id FROM first_loads ANTI JOIN bronze_transactions USING (year, month, day)
    UNION
    SELECT transaction_id FROM bronze_transactions WHERE {{valid_transaction}})
SELECT 'crashed' AS stage, count(*) AS row_count, count(DISTINCT transaction_id) AS transaction_ids
FROM silver_transactions
UNION ALL SELECT 'loaded', count(*), count(DISTINCT transaction_id) FROM loaded
UNION ALL SELECT 'compacted', count(*), count(*) FROM (SELECT DISTINCT * FROM loaded)
UNION ALL SELECT 'rebuilt', count(*), count(*) FROM rebuilt
