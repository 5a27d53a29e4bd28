SELECT object ->> 'transaction_id' AS transaction_id, object ->> 'customer_id' AS customer_id,
    object ->> 'account_id' AS account_id, object ->> 'transaction_type' AS transaction_type,
    object ->> 'merchant' AS merchant,
    CASE WHEN json_type(object, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(object ->> 'amount' AS DOUBLE) END AS amount,
    object ->> 'city' AS city, object ->> 'risk_rating' AS risk_rating,
    object ->> 'device_id' AS device_id, object ->> 'channel' AS channel,
    object ->> 'event_timestamp' AS event_timestamp, msg_timestamp, msg_partition, msg_offset
FROM ({{with_object transaction_messages}})
