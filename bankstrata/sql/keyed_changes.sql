SELECT *, (SELECT coalesce(max(customer_sk), 0) FROM customer_dim)
    + row_number() OVER (ORDER BY change_type DESC, customer_id) AS customer_sk
FROM ({{classified_customers $1}})
WHERE change_type <> 'UNCHANGED'
