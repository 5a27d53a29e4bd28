CASE
    WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
    THEN try_cast(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(
        CASE $1[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
        * coalesce(try_cast($1[-5:-4] AS INT) * 60 + try_cast($1[-2:] AS INT), 0))
END
