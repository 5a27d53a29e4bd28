WITH clean AS ({{clean_transactions}})
{{city_changes clean}}
