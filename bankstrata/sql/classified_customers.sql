SELECT s.*, CASE
    WHEN s.customer_id NOT IN (SELECT customer_id FROM customer_dim WHERE is_current) THEN 'NEW'
    WHEN EXISTS (
        SELECT 1 FROM customer_dim d
        WHERE d.is_current AND d.customer_id = s.customer_id
            AND {{attributes d}} <> {{attributes s}}) THEN 'CHANGED'
    ELSE 'UNCHANGED' END AS change_type
FROM $1 s
