[coalesce($1.customer_name, ''), coalesce($1.email, ''), coalesce($1.phone, ''),
 coalesce($1.city, ''), coalesce($1.risk_rating, '')]
