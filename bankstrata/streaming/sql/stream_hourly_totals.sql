SELECT date_trunc('hour', event_time) AS hour_start, channel, count(*) AS transactions,
    sum(amount) AS total_amount, max(amount) AS max_amount
FROM ({{first_streamed_events}})
GROUP BY ALL
