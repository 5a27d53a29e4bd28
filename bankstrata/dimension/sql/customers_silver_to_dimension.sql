WITH staged AS ({{staged_customers}}), changes AS ({{keyed_changes staged}})
{{merged_dimension changes}}
