WITH staged AS ({{staged_customers}})
SELECT customer_id, change_type, customer_sk FROM ({{keyed_changes staged}})
