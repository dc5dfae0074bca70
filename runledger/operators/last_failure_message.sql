-- Error and start of each window job's latest FAILED run.
WITH w AS (SELECT * FROM job_runs WHERE started_on >= TIMESTAMPTZ '2024-03-01 07:00:00+00'),
f AS (
    SELECT job_name, error_message AS last_failure_message, started_on AS last_failure_time
    FROM (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY started_on DESC, job_run_id DESC) AS rn
          FROM w WHERE job_state = 'FAILED')
    WHERE rn = 1
)
SELECT j.job_name, f.last_failure_message, f.last_failure_time
FROM (SELECT DISTINCT job_name FROM w) j LEFT JOIN f USING (job_name)
