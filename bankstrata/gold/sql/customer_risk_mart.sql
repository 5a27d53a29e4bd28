WITH clean AS ({{clean_transactions}}),
rated AS (
    SELECT *, {{rating profile_risk}} AS profile_rating, {{rating risk_rating}} AS sent_rating
    FROM ({{with_version clean}}))
SELECT date_trunc('month', event_time)::DATE AS month_start, profile_rating, home_city,
    count(*) AS transactions, count(DISTINCT customer_id) AS customers, sum(amount) AS total_amount,
    count(*) FILTER (
        sent_rating <> profile_rating AND 'UNKNOWN' NOT IN (sent_rating, profile_rating)
    ) AS rating_conflicts
FROM rated
GROUP BY ALL
