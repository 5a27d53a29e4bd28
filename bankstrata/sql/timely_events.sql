SELECT * FROM ({{streamed_events}})
WHERE event_time BETWEEN msg_timestamp - INTERVAL 24 HOURS AND msg_timestamp + INTERVAL 24 HOURS
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, event_time ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
