WITH last_runs AS (
    SELECT job_name, status AS last_status, start_time AS last_started, error_message AS last_error,
        max(end_time) FILTER (status = 'SUCCESS') OVER (PARTITION BY job_name) AS last_succeeded
    FROM job_runs
    QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY start_time DESC, run_id DESC) = 1)
SELECT job_name, last_processed_timestamp AS watermark, last_status, last_started, last_error,
    last_succeeded
FROM job_watermarks FULL JOIN last_runs USING (job_name)
