SELECT * EXCLUDE (msg_partition, msg_offset) FROM ({{decoded_transactions}})
WHERE {{valid_transaction}}
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
