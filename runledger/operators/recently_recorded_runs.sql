-- The five most recently recorded runs.
SELECT (row_number() OVER (ORDER BY recorded_at DESC, job_run_id DESC))::INTEGER AS rank,
       job_run_id, job_name, job_state, recorded_at
FROM job_runs ORDER BY recorded_at DESC, job_run_id DESC LIMIT 5
