SELECT *, {{parsed_time update_timestamp}} AS update_time FROM ({{decoded_updates}})
WHERE {{valid_update}}
