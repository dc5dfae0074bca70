-- Each job's latest-started run in the window before 2024-03-08 07:00 UTC.
SELECT job_name, job_run_id, job_state AS last_run_state, started_on AS last_run_time,
       error_message AS last_error_message
FROM (
    SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY started_on DESC, job_run_id DESC) AS rn
    FROM job_runs WHERE started_on >= TIMESTAMPTZ '2024-03-01 07:00:00+00'
) WHERE rn = 1
