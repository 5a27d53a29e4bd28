WITH sent AS ({{all_messages}}),
fields AS (
    SELECT feed, msg_timestamp, field.key AS field_name, CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(field.type) END AS json_type
    FROM ({{with_object sent}}), json_each(object) field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY feed, msg_partition, msg_offset, field.key)),
declared AS (
    SELECT feed, column_name AS field_name, if(column_type = 'DOUBLE', 'number', 'string') AS wanted
    FROM (
        SELECT 'transactions' AS feed, * FROM (DESCRIBE bronze_transactions)
        UNION ALL
        SELECT 'customers', * FROM (DESCRIBE bronze_customers))
    WHERE column_type IN ('VARCHAR', 'DOUBLE'))
SELECT feed, field_name, json_type, CASE
        WHEN wanted IS NULL THEN 'unknown_field' WHEN json_type IN ('null', wanted) THEN 'ok'
        ELSE 'wrong_type' END AS verdict,
    count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM fields LEFT JOIN declared USING (feed, field_name)
GROUP BY ALL
