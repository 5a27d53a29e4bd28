WITH RECURSIVE links AS ({{device_links}}),
neighbours AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM links a JOIN links b ON a.device_id = b.device_id AND a.customer_id <> b.customer_id),
reachable AS (
    SELECT * FROM neighbours
    UNION
    SELECT r.customer_id, n.other FROM reachable r JOIN neighbours n ON n.customer_id = r.other),
members AS (
    SELECT customer_id, min(other) AS ring_id, customer_id IN ({{confirmed_customers}}) AS confirmed
    FROM reachable GROUP BY customer_id)
SELECT customer_id, ring_id, count(*) OVER ring AS ring_size,
    count(*) FILTER (confirmed) OVER ring AS fraud_customers
FROM members
WINDOW ring AS (PARTITION BY ring_id)
