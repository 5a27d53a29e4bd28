SELECT object ->> 'customer_id' AS customer_id, object ->> 'customer_name' AS customer_name,
    object ->> 'email' AS email, object ->> 'phone' AS phone, object ->> 'city' AS city,
    object ->> 'risk_rating' AS risk_rating, object ->> 'update_timestamp' AS update_timestamp,
    msg_timestamp, msg_partition, msg_offset
FROM ({{with_object customer_messages}})
