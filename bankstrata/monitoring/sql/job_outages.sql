WITH numbered AS (
    SELECT *, status = 'SUCCESS' AS ok, row_number() OVER turn AS place,
        coalesce(lag(status) OVER turn = 'SUCCESS', true) AS was_healthy
    FROM job_runs
    WINDOW turn AS (PARTITION BY job_name ORDER BY start_time, run_id))
SELECT run_id AS first_run_id, job_name, start_time AS started_at,
    coalesce(min(place) FILTER (ok) OVER onwards, max(place) OVER onwards + 1) - place AS failed_runs,
    error_message AS first_error, arg_min(end_time, place) FILTER (ok) OVER onwards AS recovered_at
FROM numbered
WINDOW onwards AS (PARTITION BY job_name ORDER BY place DESC)
QUALIFY was_healthy AND NOT ok
