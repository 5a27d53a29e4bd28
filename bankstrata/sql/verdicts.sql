SELECT transaction_id, is_fraud FROM fraud_labels
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY labeled_at DESC, is_fraud DESC) = 1
