-- Jobs that ran in the week before 2024-03-01 07:00 UTC and not since.
SELECT job_name, max(started_on) AS last_run_time
FROM job_runs WHERE started_on IS NOT NULL
GROUP BY job_name
HAVING count(*) FILTER (WHERE started_on >= TIMESTAMPTZ '2024-02-23 07:00:00+00'
                          AND started_on < TIMESTAMPTZ '2024-03-01 07:00:00+00') > 0
   AND max(started_on) < TIMESTAMPTZ '2024-03-01 07:00:00+00'
