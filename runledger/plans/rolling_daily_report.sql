-- The 07:00 UTC seven-day report of every day from 2024-02-22 to 2024-03-10, windows bounded above.
WITH days AS (
    SELECT unnest(generate_series(DATE '2024-02-22', DATE '2024-03-10', INTERVAL 1 DAY))::DATE AS report_date
),
w AS (
    SELECT d.report_date, r.*
    FROM days d JOIN job_runs r
      ON r.started_on >= (d.report_date + INTERVAL 7 HOUR - INTERVAL 7 DAY) AT TIME ZONE 'UTC'
     AND r.started_on < (d.report_date + INTERVAL 7 HOUR) AT TIME ZONE 'UTC'
),
latest AS (
    SELECT report_date, job_name, job_state AS last_run_state, started_on AS last_run_time, error_message AS last_error_message
    FROM (SELECT *, row_number() OVER (PARTITION BY report_date, job_name ORDER BY started_on DESC, job_run_id DESC) AS rn FROM w)
    WHERE rn = 1
),
agg AS (
    SELECT report_date, job_name, count(*)::BIGINT AS total_runs,
           count(*) FILTER (WHERE job_state = 'SUCCEEDED')::BIGINT AS success_count,
           count(*) FILTER (WHERE job_state = 'FAILED')::BIGINT AS failure_count,
           sum((execution_time_seconds * 100)::HUGEINT) AS cents, count(execution_time_seconds) AS n
    FROM w GROUP BY report_date, job_name
)
SELECT a.report_date, a.job_name, a.total_runs, a.success_count, a.failure_count, l.last_run_state, l.last_run_time,
       CASE WHEN a.n > 0 THEN (sign(a.cents) * ((2 * abs(a.cents) + a.n) // (2 * a.n)))::DECIMAL(38,0) * 0.01 END::DECIMAL(12,2)
           AS avg_execution_time_seconds,
       l.last_error_message
FROM agg a JOIN latest l USING (report_date, job_name)
