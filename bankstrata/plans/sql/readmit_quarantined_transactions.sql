WITH orphans AS (
    SELECT * REPLACE ('' AS customer_id) FROM bronze_transactions b WHERE b.customer_id IS NULL),
known AS (
    SELECT transaction_id FROM silver_transactions
    UNION SELECT transaction_id FROM bronze_transactions WHERE {{valid_transaction}}),
accounts AS (
    SELECT account_id, list(DISTINCT customer_id) AS holders FROM silver_transactions
    WHERE account_id <> '' AND customer_id <> ''
    GROUP BY account_id)
SELECT transaction_id, account_id, amount, ingestion_time, CASE
        WHEN transaction_id IN (FROM known) THEN 'superseded'
        WHEN holders IS NULL THEN 'no_holder'
        WHEN len(holders) > 1 THEN 'several_holders'
        ELSE 'readmitted' END AS outcome,
    if(len(holders) = 1 AND transaction_id NOT IN (FROM known), holders[1], NULL) AS customer_id
FROM ({{first_transaction_arrivals orphans}}) LEFT JOIN accounts USING (account_id)
