WITH sent AS ({{all_messages}})
SELECT feed, msg_partition, msg_offset, msg_timestamp, CASE
    WHEN value IS NULL OR regexp_full_match(try(decode(value)), '\s*') THEN 'empty'
    WHEN parsed IS NULL THEN 'malformed' ELSE 'not_object' END AS reason, value
FROM ({{with_object sent}})
WHERE object IS NULL
