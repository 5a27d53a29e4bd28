WITH compared AS (
    SELECT *, [customer_name, email, phone, city, risk_rating] AS new_values,
        lag(new_values) OVER (PARTITION BY customer_id ORDER BY effective_from, customer_sk) AS old_values
    FROM customer_dim
    QUALIFY old_values IS NOT NULL)
SELECT * FROM (
    SELECT customer_sk, unnest(['customer_name', 'email', 'phone', 'city', 'risk_rating']) AS attribute,
        customer_id, effective_from AS changed_at,
        unnest(old_values) AS old_value, unnest(new_values) AS new_value
    FROM compared)
WHERE coalesce(old_value, '') <> coalesce(new_value, '')
