WITH seen AS (
    SELECT customer_id, {{parsed_time update_timestamp}} AS update_time FROM silver_customers
    WHERE processed_timestamp <= {{watermark cust_silver_to_wh}}),
staged AS (
    SELECT * FROM ({{staged_customers}}) s
    WHERE NOT EXISTS (
        SELECT 1 FROM seen
        WHERE seen.customer_id = s.customer_id AND seen.update_time > s.update_timestamp)),
changes AS ({{keyed_changes staged}})
{{merged_dimension changes}}
