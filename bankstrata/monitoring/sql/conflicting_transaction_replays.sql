SELECT transaction_id, count(*) AS arrivals,
    count(DISTINCT (customer_id, account_id, transaction_type, merchant, amount, city, risk_rating,
        device_id, channel, event_timestamp)) AS variants,
    concat_ws(',',
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [account_id]) > 1, 'account_id', NULL),
        if(count(DISTINCT [transaction_type]) > 1, 'transaction_type', NULL),
        if(count(DISTINCT [merchant]) > 1, 'merchant', NULL),
        if(count(DISTINCT [amount]) > 1, 'amount', NULL),
        if(count(DISTINCT [city]) > 1, 'city', NULL),
        if(count(DISTINCT [risk_rating]) > 1, 'risk_rating', NULL),
        if(count(DISTINCT [device_id]) > 1, 'device_id', NULL),
        if(count(DISTINCT [channel]) > 1, 'channel', NULL),
        if(count(DISTINCT [event_timestamp]) > 1, 'event_timestamp', NULL)) AS differing_fields,
    min(ingestion_time) AS first_ingested, max(ingestion_time) AS last_ingested
FROM bronze_transactions
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING variants > 1
