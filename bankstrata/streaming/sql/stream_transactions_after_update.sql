WITH timely_updates AS (
    SELECT DISTINCT customer_id, update_time FROM ({{streamed_updates}})
    WHERE update_time BETWEEN msg_timestamp - INTERVAL 24 HOURS AND msg_timestamp + INTERVAL 24 HOURS)
SELECT transaction_id, event_time, customer_id, amount, max(update_time) AS last_update_time,
    count(*) AS updates
FROM ({{timely_events}}) JOIN timely_updates USING (customer_id)
WHERE update_time BETWEEN event_time - INTERVAL 6 HOURS AND event_time
GROUP BY ALL
