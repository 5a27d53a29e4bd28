WITH timely AS ({{timely_events}})
SELECT transaction_id, event_time, customer_id, city, previous_city, previous_time
FROM ({{city_changes timely}})
