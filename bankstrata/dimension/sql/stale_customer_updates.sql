SELECT customer_id, update_timestamp, processed_timestamp, update_time,
    max(update_time) OVER (
        PARTITION BY customer_id ORDER BY processed_timestamp
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest_known,
    update_time = max(update_time) OVER (PARTITION BY customer_id, processed_timestamp) AS latest_in_run
FROM (SELECT *, {{parsed_time update_timestamp}} AS update_time FROM silver_customers)
QUALIFY update_time < newest_known
