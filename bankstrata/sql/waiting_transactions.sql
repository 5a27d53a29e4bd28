SELECT * FROM bronze_transactions
WHERE coalesce(ingestion_time > {{watermark trans_bronze_to_silver}}, true)
