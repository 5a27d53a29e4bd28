SELECT transaction_id, customer_id, event_time, city,
    lag(transaction_id) OVER turn AS previous_transaction_id,
    lag(event_time) OVER turn AS previous_time,
    lag(city) OVER turn AS previous_city
FROM $1
WHERE {{city_key city}} IS NOT NULL
WINDOW turn AS (PARTITION BY customer_id ORDER BY event_time, transaction_id)
QUALIFY {{city_key city}} <> {{city_key previous_city}}
    AND event_time <= previous_time + INTERVAL 30 MINUTES
