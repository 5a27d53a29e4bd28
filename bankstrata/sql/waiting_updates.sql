SELECT * FROM bronze_customers
WHERE coalesce(ingestion_time > {{watermark cust_bronze_to_silver}}, true)
