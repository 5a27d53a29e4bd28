SELECT (3 - grouping(month_start) - grouping(city) - grouping(channel))::INT AS depth,
    month_start, city, channel, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
    coalesce(sum(amount), 0) AS total_amount
FROM (SELECT *, date_trunc('month', event_time)::DATE AS month_start FROM ({{clean_transactions}}))
GROUP BY ROLLUP (month_start, city, channel)
