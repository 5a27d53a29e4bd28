WITH fresh AS (
    SELECT * FROM ({{streamed_updates}}) WHERE update_time IS NOT NULL
    QUALIFY coalesce(update_time > max(update_time) OVER (
        PARTITION BY customer_id ORDER BY msg_timestamp, msg_partition, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
versions AS (
    SELECT * FROM fresh f
    QUALIFY {{attributes f}} IS DISTINCT FROM lag({{attributes f}}) OVER (
        PARTITION BY customer_id ORDER BY msg_timestamp, msg_partition, msg_offset))
SELECT customer_id, customer_name, email, phone, city, risk_rating,
    row_number() OVER turn AS version_no, msg_timestamp AS effective_from,
    lead(msg_timestamp) OVER turn AS effective_to, effective_to IS NULL AS is_current
FROM versions
WINDOW turn AS (PARTITION BY customer_id ORDER BY msg_timestamp, msg_partition, msg_offset)
