SELECT feed, msg_partition, msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER turn - 1 AS last_missing, last_missing - msg_offset AS missing_messages,
    msg_timestamp AS time_before, lead(msg_timestamp) OVER turn AS time_after
FROM ({{all_messages}})
WINDOW turn AS (PARTITION BY feed, msg_partition ORDER BY msg_offset)
QUALIFY missing_messages > 0
