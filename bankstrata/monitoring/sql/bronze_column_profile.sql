WITH cells AS (
    SELECT 'transactions' AS feed, field_name, cell FROM bronze_transactions
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (
        transaction_id, customer_id, account_id, transaction_type, merchant, city, risk_rating,
        device_id, channel, event_timestamp))
    UNION ALL
    SELECT 'customers', field_name, cell FROM bronze_customers
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (
        customer_id, customer_name, email, phone, city, risk_rating, update_timestamp))),
text_fields AS (
    SELECT 'transactions' AS feed, column_name AS field_name
    FROM (DESCRIBE bronze_transactions) WHERE column_type = 'VARCHAR'
    UNION ALL
    SELECT 'customers', column_name FROM (DESCRIBE bronze_customers) WHERE column_type = 'VARCHAR')
SELECT feed, field_name, count(cells.feed) AS row_count, count(cells.feed) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(*) FILTER (trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_count,
    max(length(cell))::INT AS max_length
FROM text_fields LEFT JOIN cells USING (feed, field_name)
GROUP BY feed, field_name
UNION ALL
SELECT 'transactions', 'amount', count(*), count(*) - count(amount), count(DISTINCT amount),
    NULL, NULL, NULL
FROM bronze_transactions
