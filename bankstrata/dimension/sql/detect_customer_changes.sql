WITH staged AS ({{staged_customers}}),
differences AS (
    SELECT customer_id, concat_ws(',',
        if(bool_or(coalesce(s.customer_name, '') <> coalesce(d.customer_name, '')), 'customer_name', NULL),
        if(bool_or(coalesce(s.email, '') <> coalesce(d.email, '')), 'email', NULL),
        if(bool_or(coalesce(s.phone, '') <> coalesce(d.phone, '')), 'phone', NULL),
        if(bool_or(coalesce(s.city, '') <> coalesce(d.city, '')), 'city', NULL),
        if(bool_or(coalesce(s.risk_rating, '') <> coalesce(d.risk_rating, '')), 'risk_rating', NULL)
    ) AS names
    FROM staged s JOIN customer_dim d USING (customer_id)
    WHERE d.is_current
    GROUP BY customer_id)
SELECT c.*, coalesce(names, '') AS changed_columns
FROM ({{classified_customers staged}}) c LEFT JOIN differences USING (customer_id)
