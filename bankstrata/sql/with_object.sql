SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS object
FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS parsed FROM $1)
