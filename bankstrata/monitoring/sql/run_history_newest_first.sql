SELECT run_id, row_number() OVER (ORDER BY start_time DESC, run_id) AS run_rank, job_name, status,
    start_time, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
    records_read, records_written, records_rejected,
    coalesce(records_duplicates, records_read - records_rejected - records_written) AS records_duplicates,
    error_message
FROM job_runs
