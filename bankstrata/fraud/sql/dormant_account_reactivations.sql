SELECT account_id,
       if(abs(epoch(event_time) - epoch(ingestion_time)) > 365 * 86400, ingestion_time, event_time)
           ::DATE AS event_date,
       count(*) AS transactions, sum(amount) AS total_amount,
       lag(event_date) OVER (PARTITION BY account_id ORDER BY event_date) AS last_used,
       (event_date - last_used - 1)::INT AS dormant_days
FROM ({{clean_transactions}})
GROUP BY account_id, event_date
QUALIFY dormant_days >= 30
