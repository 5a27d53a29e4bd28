SELECT * FROM ({{staged_customers}})
WHERE {{fits_warehouse}}
