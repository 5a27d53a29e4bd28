CASE WHEN upper(trim($1, ' ')) IN ('LOW', 'MEDIUM', 'HIGH') THEN upper(trim($1, ' ')) ELSE 'UNKNOWN' END
