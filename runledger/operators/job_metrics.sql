-- Per-job reliability over the seven days before 2024-03-08 07:00 UTC (no upper bound).
WITH w AS (
    SELECT * FROM job_runs
    WHERE started_on >= TIMESTAMPTZ '2024-03-01 07:00:00+00'
),
latest AS (
    SELECT job_name, job_state AS last_run_state, started_on AS last_run_time,
           error_message AS last_error_message
    FROM (
        SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY started_on DESC, job_run_id DESC) AS rn
        FROM w
    ) WHERE rn = 1
),
agg AS (
    SELECT job_name,
           count(*)::BIGINT AS total_runs,
           count(*) FILTER (WHERE job_state = 'SUCCEEDED')::BIGINT AS success_count,
           count(*) FILTER (WHERE job_state = 'FAILED')::BIGINT AS failure_count,
           sum((execution_time_seconds * 100)::HUGEINT) AS cents,
           count(execution_time_seconds) AS n
    FROM w GROUP BY job_name
)
SELECT a.job_name, a.total_runs, a.success_count, a.failure_count,
       l.last_run_state, l.last_run_time,
       CASE WHEN a.n > 0 THEN
           (sign(a.cents) * ((2 * abs(a.cents) + a.n) // (2 * a.n)))::DECIMAL(38,0) * 0.01
       END::DECIMAL(12,2) AS avg_execution_time_seconds,
       l.last_error_message
FROM agg a JOIN latest l USING (job_name)
ORDER BY a.failure_count DESC, a.total_runs DESC, a.job_name
