WITH staged AS ({{staged_customers}}), changes AS ({{keyed_changes staged}})
SELECT 1 AS attempt, 'FAILED' AS status, count(*) AS dimension_rows,
    count(*) FILTER (is_current) AS current_rows, {{watermark cust_silver_to_wh}} AS watermark_after
FROM customer_dim
UNION ALL
SELECT 2, 'FAILED', NULL, NULL, {{watermark cust_silver_to_wh}}
UNION ALL
SELECT 3, 'SUCCESS', count(*), count(*) FILTER (is_current), coalesce(
    (SELECT max(processed_timestamp) FROM ({{waiting_silver_updates}})), {{watermark cust_silver_to_wh}})
FROM ({{merged_dimension changes}})
