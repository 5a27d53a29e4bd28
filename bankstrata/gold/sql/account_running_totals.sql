SELECT transaction_id, account_id, month_start, row_number() OVER statement AS line_no, event_time,
    amount, sum(amount) OVER statement AS running_amount
FROM (SELECT *, date_trunc('month', event_time)::DATE AS month_start FROM ({{clean_transactions}}))
WINDOW statement AS (PARTITION BY account_id, month_start ORDER BY event_time, transaction_id)
