coalesce(transaction_id IS NOT NULL AND customer_id IS NOT NULL AND account_id IS NOT NULL
    AND amount > 0, false)
