-- One-row summary of the per-job report for the window before 2024-03-08 07:00 UTC.
WITH w AS (
    SELECT * FROM job_runs WHERE started_on >= TIMESTAMPTZ '2024-03-01 07:00:00+00'
),
t AS (
    SELECT count(*)::BIGINT AS total_runs,
           count(*) FILTER (WHERE job_state = 'SUCCEEDED')::BIGINT AS successful_runs,
           count(*) FILTER (WHERE job_state = 'FAILED')::BIGINT AS failed_runs,
           count(DISTINCT job_name)::BIGINT AS distinct_jobs
    FROM w
)
SELECT DATE '2024-03-08' AS report_date, total_runs, successful_runs, failed_runs,
       CASE WHEN total_runs > 0 THEN successful_runs::DOUBLE / total_runs::DOUBLE * 100 ELSE 0.0 END AS success_rate,
       printf('%.1f%%', CASE WHEN total_runs > 0 THEN successful_runs::DOUBLE / total_runs::DOUBLE * 100 ELSE 0.0 END)
           AS success_rate_text,
       distinct_jobs
FROM t
