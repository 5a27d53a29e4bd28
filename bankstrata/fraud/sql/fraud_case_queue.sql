WITH clean AS ({{clean_transactions}}),
hits AS (
    SELECT *, amount > 100000 AS large, span_count >= 5 AS fast,
        transaction_id IN (SELECT transaction_id FROM ({{city_changes clean}})) AS moved
    FROM ({{with_velocity clean}})),
cases AS (
    SELECT event_time::DATE AS event_date, customer_id, count(*) FILTER (large) AS high_value_hits,
        count(*) FILTER (fast) AS velocity_hits, count(*) FILTER (moved) AS city_hits,
        count(*) AS flagged, sum(amount) AS flagged_amount
    FROM hits WHERE large OR fast OR moved GROUP BY ALL)
SELECT *, row_number() OVER (
    PARTITION BY event_date
    ORDER BY sign(high_value_hits) + sign(velocity_hits) + sign(city_hits) DESC, flagged DESC,
        customer_id) AS case_rank
FROM cases
