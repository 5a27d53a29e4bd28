WITH bronze AS (
    SELECT * EXCLUDE (msg_timestamp, msg_partition, msg_offset), msg_timestamp AS ingestion_time,
        year(msg_timestamp)::INT AS year, month(msg_timestamp)::INT AS month,
        day(msg_timestamp)::INT AS day
    FROM ({{decoded_transactions}})),
earlier AS (SELECT * FROM bronze WHERE ingestion_time < '2026-02-16'),
later AS (SELECT * FROM bronze WHERE ingestion_time >= '2026-02-16')
SELECT *, TIMESTAMP '2026-02-16' AS processed_timestamp, 'bronze' AS source_layer
FROM ({{first_transaction_arrivals earlier}})
UNION ALL
SELECT *, TIMESTAMP '2026-02-23', 'bronze' FROM ({{first_transaction_arrivals later}})
