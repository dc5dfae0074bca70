-- Fleet summary of every day's 07:00 UTC seven-day window from 2024-02-22 to 2024-03-10.
WITH days AS (
    SELECT unnest(generate_series(DATE '2024-02-22', DATE '2024-03-10', INTERVAL 1 DAY))::DATE AS report_date
),
t AS (
    SELECT d.report_date, count(*)::BIGINT AS total_runs,
           count(*) FILTER (WHERE r.job_state = 'SUCCEEDED')::BIGINT AS successful_runs,
           count(*) FILTER (WHERE r.job_state = 'FAILED')::BIGINT AS failed_runs,
           count(DISTINCT r.job_name)::BIGINT AS distinct_jobs
    FROM days d JOIN job_runs r
      ON r.started_on >= (d.report_date + INTERVAL 7 HOUR - INTERVAL 7 DAY) AT TIME ZONE 'UTC'
     AND r.started_on < (d.report_date + INTERVAL 7 HOUR) AT TIME ZONE 'UTC'
    GROUP BY d.report_date
)
SELECT report_date, total_runs, successful_runs, failed_runs,
       successful_runs::DOUBLE / total_runs::DOUBLE * 100 AS success_rate,
       printf('%.1f%%', successful_runs::DOUBLE / total_runs::DOUBLE * 100) AS success_rate_text,
       distinct_jobs
FROM t
