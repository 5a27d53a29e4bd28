WITH newest AS (
    SELECT customer_id, customer_name, email, phone, city, risk_rating,
        update_time AS update_timestamp
    FROM (SELECT *, {{parsed_time update_timestamp}} AS update_time FROM silver_customers) u
    WHERE processed_timestamp <= {{watermark cust_silver_to_wh}}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY u.update_time DESC, u.processed_timestamp DESC, u.update_timestamp DESC) = 1),
differences AS (
    SELECT DISTINCT n.customer_id, place
    FROM newest n JOIN customer_dim d ON d.customer_id = n.customer_id AND d.is_current,
        range(1, 6) places(place)
    WHERE {{attributes n}}[place] <> {{attributes d}}[place])
SELECT c.*, (
    SELECT coalesce(string_agg(
        ['customer_name', 'email', 'phone', 'city', 'risk_rating'][place], ',' ORDER BY place), '')
    FROM differences WHERE customer_id = c.customer_id) AS changed_columns
FROM ({{classified_customers newest}}) c
WHERE change_type <> 'UNCHANGED'
