SELECT transaction_id, account_id, event_time, amount, merchant,
       lag(transaction_id) OVER same_charge AS previous_transaction_id,
       lag(event_time) OVER same_charge AS previous_time
FROM ({{clean_transactions}})
WHERE merchant != ''
WINDOW same_charge AS (PARTITION BY account_id, merchant, amount ORDER BY event_time, transaction_id)
QUALIFY event_time <= previous_time + INTERVAL 10 MINUTES
