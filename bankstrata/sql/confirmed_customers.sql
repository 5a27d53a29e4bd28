SELECT DISTINCT customer_id FROM silver_transactions JOIN ({{verdicts}}) USING (transaction_id)
WHERE is_fraud
