-- Every job of the window before 2024-03-08 07:00 UTC ranked by failures, then runs, then name.
WITH agg AS (
    SELECT job_name, count(*)::BIGINT AS total_runs,
           count(*) FILTER (WHERE job_state = 'FAILED')::BIGINT AS failure_count
    FROM job_runs WHERE started_on >= TIMESTAMPTZ '2024-03-01 07:00:00+00'
    GROUP BY job_name
)
SELECT (row_number() OVER (ORDER BY failure_count DESC, total_runs DESC, job_name))::INTEGER AS rank,
       job_name, failure_count, total_runs
FROM agg
