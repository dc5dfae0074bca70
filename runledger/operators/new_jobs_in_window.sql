-- Jobs whose first run started at or after 2024-03-01 07:00 UTC.
SELECT job_name, min(started_on) AS first_run_time
FROM job_runs WHERE started_on IS NOT NULL
GROUP BY job_name
HAVING min(started_on) >= TIMESTAMPTZ '2024-03-01 07:00:00+00'
