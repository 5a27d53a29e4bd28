SELECT * FROM ({{streamed_events}})
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
