-- Outcome flips between consecutive SUCCEEDED/FAILED runs per job.
WITH d AS (
    SELECT job_name, job_state,
           lag(job_state) OVER (PARTITION BY job_name ORDER BY started_on, job_run_id) AS prev
    FROM job_runs WHERE started_on IS NOT NULL AND job_state IN ('SUCCEEDED', 'FAILED')
)
SELECT job_name, count(*)::BIGINT AS decided_runs,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> job_state)::BIGINT AS flips
FROM d GROUP BY job_name
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> job_state) > 0
