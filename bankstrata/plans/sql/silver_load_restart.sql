WITH loaded AS (
    SELECT count(*) AS n_read, count(DISTINCT transaction_id) FILTER ({{valid_transaction}}) AS written,
        coalesce(max(ingestion_time), {{watermark trans_bronze_to_silver}}) AS through,
        (SELECT count(*) FROM silver_transactions) AS at_start
    FROM ({{waiting_transactions}}))
SELECT 1 AS attempt, 'FAILED' AS status, 0::BIGINT AS records_read, 0::BIGINT AS records_written,
    'Stopped after writing, before the watermark moved' AS error_message,
    {{watermark trans_bronze_to_silver}} AS watermark_after, NULL::BIGINT AS silver_rows
UNION ALL
SELECT 2, 'SUCCESS', n_read, written, NULL, through, at_start + written FROM loaded
UNION ALL
SELECT 3, 'SUCCESS', 0, 0, NULL, through, at_start + written FROM loaded
