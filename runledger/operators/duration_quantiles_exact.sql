-- Exact median, 95th percentile and maximum duration per job of the window before 2024-03-08 07:00 UTC.
WITH v AS (
    SELECT job_name, execution_time_seconds AS x,
           row_number() OVER (PARTITION BY job_name ORDER BY execution_time_seconds) AS pos,
           count(*) OVER (PARTITION BY job_name) AS n
    FROM job_runs
    WHERE started_on >= TIMESTAMPTZ '2024-03-01 07:00:00+00' AND execution_time_seconds IS NOT NULL
)
SELECT job_name, max(n)::BIGINT AS n,
       min(x) FILTER (WHERE pos * 100 >= n * 50)::DECIMAL(12,2) AS p50,
       min(x) FILTER (WHERE pos * 100 >= n * 95)::DECIMAL(12,2) AS p95,
       max(x)::DECIMAL(12,2) AS max_duration
FROM v GROUP BY job_name
