-- Outputs published for the report of 2024-03-08: CSV rows, one summary row, up to five top jobs.
WITH j AS (
    SELECT count(DISTINCT job_name)::BIGINT AS jobs
    FROM job_runs WHERE started_on >= TIMESTAMPTZ '2024-03-01 07:00:00+00'
)
SELECT 'metrics_csv' AS output, DATE '2024-03-08' AS report_date, jobs AS rows FROM j WHERE jobs > 0
UNION ALL
SELECT 'summary', DATE '2024-03-08', 1::BIGINT FROM j WHERE jobs > 0
UNION ALL
SELECT 'top_jobs', DATE '2024-03-08', least(jobs, 5)::BIGINT FROM j WHERE jobs > 0
