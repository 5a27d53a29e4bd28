WITH firsts AS (
    SELECT * FROM ({{clean_transactions}})
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, {{city_key city}} ORDER BY event_time, transaction_id) = 1)
SELECT transaction_id, customer_id, event_time, amount, city, home_city
FROM ({{with_version firsts}})
WHERE {{city_key city}} <> {{city_key home_city}}
