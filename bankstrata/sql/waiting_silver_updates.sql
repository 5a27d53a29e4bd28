SELECT *, {{parsed_time update_timestamp}} AS update_time FROM silver_customers
WHERE coalesce(processed_timestamp > {{watermark cust_silver_to_wh}}, true)
