WITH versions AS (
    SELECT *, count(*) FILTER (is_current) OVER (PARTITION BY customer_id) AS current_rows,
        lead(effective_from) OVER turn AS next_from,
        lag({{attributes d}}) OVER turn = {{attributes d}} AS repeats
    FROM customer_dim d
    WINDOW turn AS (PARTITION BY customer_id ORDER BY effective_from, customer_sk))
SELECT * FROM (
    SELECT customer_sk, customer_id, unnest([
        if(is_current AND current_rows > 1, 'multiple_current', NULL),
        if(next_from IS NULL AND current_rows = 0, 'no_current', NULL),
        if(is_current <> (effective_to IS NULL), 'flag_mismatch', NULL),
        if(effective_to <= effective_from, 'empty_interval', NULL),
        if(coalesce(effective_to, 'infinity') > next_from, 'overlap', NULL),
        if(effective_to < next_from, 'gap', NULL),
        if(repeats, 'no_change', NULL)]) AS problem
    FROM versions)
WHERE problem IS NOT NULL
