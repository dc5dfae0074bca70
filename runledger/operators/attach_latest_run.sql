-- Every window run with its job's latest run.
WITH w AS (SELECT * FROM job_runs WHERE started_on >= TIMESTAMPTZ '2024-03-01 07:00:00+00'),
latest AS (
    SELECT job_name, job_run_id AS last_run_id, job_state AS last_run_state, started_on AS last_run_time
    FROM (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY started_on DESC, job_run_id DESC) AS rn FROM w)
    WHERE rn = 1
)
SELECT w.job_run_id, w.job_name, w.job_state, l.last_run_id, l.last_run_state, l.last_run_time
FROM w JOIN latest l USING (job_name)
