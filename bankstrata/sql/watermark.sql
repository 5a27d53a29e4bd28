(SELECT max(last_processed_timestamp) FROM job_watermarks WHERE job_name = '$1')
