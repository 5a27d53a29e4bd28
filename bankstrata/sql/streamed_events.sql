SELECT * FROM (SELECT *, {{parsed_time event_timestamp}} AS event_time FROM ({{decoded_transactions}}))
WHERE {{valid_transaction}} AND isfinite(amount) AND event_time IS NOT NULL
