-- The five most-failed jobs of the window before 2024-03-08 07:00 UTC.
WITH w AS (
    SELECT * FROM job_runs WHERE started_on >= TIMESTAMPTZ '2024-03-01 07:00:00+00'
),
latest AS (
    SELECT job_name, job_state AS last_run_state
    FROM (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY started_on DESC, job_run_id DESC) AS rn FROM w)
    WHERE rn = 1
),
agg AS (
    SELECT job_name, count(*)::BIGINT AS total_runs,
           count(*) FILTER (WHERE job_state = 'SUCCEEDED')::BIGINT AS success_count,
           count(*) FILTER (WHERE job_state = 'FAILED')::BIGINT AS failure_count
    FROM w GROUP BY job_name
)
SELECT (row_number() OVER (ORDER BY failure_count DESC, total_runs DESC, job_name))::INTEGER AS rank,
       job_name, total_runs, success_count, failure_count, last_run_state
FROM agg JOIN latest USING (job_name)
ORDER BY rank
LIMIT 5
