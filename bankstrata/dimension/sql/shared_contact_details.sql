WITH profiles AS (
    SELECT * FROM customer_dim WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk DESC) = 1
), contacts AS (
    SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM profiles
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM profiles
)
SELECT *, count(*) OVER same AS customers, min(customer_id) OVER same AS first_customer_id
FROM contacts
WHERE contact != ''
WINDOW same AS (PARTITION BY kind, contact)
QUALIFY customers > 1
