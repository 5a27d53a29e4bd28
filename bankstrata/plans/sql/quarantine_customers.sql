WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN customer_id IS NULL THEN 'customer_id_null' END,
        CASE WHEN customer_name IS NULL THEN 'customer_name_null' END,
        CASE WHEN email IS NULL THEN 'email_null' END) AS reasons
    FROM bronze_customers)
SELECT *, EXISTS (
    SELECT 1 FROM checked later
    WHERE later.reasons = '' AND later.customer_id = bad.customer_id
        AND later.ingestion_time > bad.ingestion_time) AS superseded
FROM checked bad
WHERE reasons <> ''
