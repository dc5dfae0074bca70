-- The per-job report of the window before 2024-03-08 07:00 UTC as CSV records: header first, then report order.
WITH w AS (
    SELECT * FROM job_runs WHERE started_on >= TIMESTAMPTZ '2024-03-01 07:00:00+00'
),
latest AS (
    SELECT job_name, job_state AS last_run_state, started_on AS last_run_time, error_message AS last_error_message
    FROM (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY started_on DESC, job_run_id DESC) AS rn FROM w)
    WHERE rn = 1
),
agg AS (
    SELECT job_name, count(*)::BIGINT AS total_runs,
           count(*) FILTER (WHERE job_state = 'SUCCEEDED')::BIGINT AS success_count,
           count(*) FILTER (WHERE job_state = 'FAILED')::BIGINT AS failure_count,
           sum((execution_time_seconds * 100)::HUGEINT) AS cents, count(execution_time_seconds) AS n
    FROM w GROUP BY job_name
),
m AS (
    SELECT a.job_name, a.total_runs, a.success_count, a.failure_count, l.last_run_state, l.last_run_time,
           CASE WHEN a.n > 0 THEN (sign(a.cents) * ((2 * abs(a.cents) + a.n) // (2 * a.n)))::DECIMAL(38,0) * 0.01 END::DECIMAL(12,2)
               AS avg_execution_time_seconds,
           l.last_error_message
    FROM agg a JOIN latest l USING (job_name)
),
f AS (
    SELECT *,
           CASE WHEN last_run_time IS NULL THEN ''
                ELSE strftime(last_run_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
                     || CASE WHEN epoch_us(last_run_time) % 1000000 <> 0
                             THEN '.' || lpad(CAST(epoch_us(last_run_time) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
                     || '+00:00' END AS time_text
    FROM m
)
SELECT 1 AS record_no,
       'job_name,total_runs,success_count,failure_count,last_run_state,last_run_time,avg_execution_time_seconds,last_error_message'
           AS record
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY failure_count DESC, total_runs DESC, job_name COLLATE "binary"))::INTEGER,
       concat_ws(',',
           CASE WHEN regexp_matches(job_name, '[,"\r\n]') THEN '"' || replace(job_name, '"', '""') || '"' ELSE job_name END,
           total_runs::VARCHAR, success_count::VARCHAR, failure_count::VARCHAR,
           CASE WHEN regexp_matches(last_run_state, '[,"\r\n]') THEN '"' || replace(last_run_state, '"', '""') || '"' ELSE last_run_state END,
           time_text,
           coalesce(avg_execution_time_seconds::VARCHAR, ''),
           CASE WHEN last_error_message IS NULL THEN ''
                WHEN regexp_matches(last_error_message, '[,"\r\n]') THEN '"' || replace(last_error_message, '"', '""') || '"'
                ELSE last_error_message END)
FROM f
