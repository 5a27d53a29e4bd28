SELECT transaction_id, account_id, event_time, amount,
       count(*) OVER day_before AS parts,
       (sum(amount::DECIMAL(22, 2)) OVER day_before)::DOUBLE AS parts_amount,
       max(amount) OVER day_before AS largest_part
FROM ({{clean_transactions}})
WHERE amount <= 100000
WINDOW day_before AS (PARTITION BY account_id ORDER BY event_time
                      RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
QUALIFY parts_amount > 100000
