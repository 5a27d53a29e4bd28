SELECT job_name, date_trunc('week', start_time)::DATE AS week_start, count(*) AS runs,
    count(*) FILTER (NOT ok) AS failed_runs, count(*) FILTER (ok AND r.records_read = 0) AS empty_runs,
    coalesce(sum(r.records_read) FILTER (ok), 0)::BIGINT AS records_read,
    coalesce(sum(r.records_written) FILTER (ok), 0)::BIGINT AS records_written,
    sum(records_rejected) FILTER (ok) / nullif(sum(r.records_read) FILTER (ok), 0) AS reject_rate,
    avg(took) AS mean_seconds, max(took) AS max_seconds
FROM (
    SELECT *, status = 'SUCCESS' AS ok, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS took
    FROM job_runs) r
GROUP BY job_name, week_start
