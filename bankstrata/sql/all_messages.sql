SELECT 'transactions' AS feed, * FROM transaction_messages
UNION ALL
SELECT 'customers', * FROM customer_messages
