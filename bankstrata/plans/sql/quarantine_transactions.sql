SELECT *, concat_ws(',',
    CASE WHEN transaction_id IS NULL THEN 'transaction_id_null' END,
    CASE WHEN customer_id IS NULL THEN 'customer_id_null' END,
    CASE WHEN account_id IS NULL THEN 'account_id_null' END,
    CASE WHEN amount IS NULL OR amount <= 0 THEN 'amount_not_positive' END) AS reasons
FROM bronze_transactions
WHERE reasons <> ''
