-- Failures of one masked message, each at most 15 minutes after the one before.
WITH f AS (
    SELECT regexp_replace(error_message, '[0-9]+', '#', 'g') AS template, job_name,
           coalesce(completed_on, started_on) AS failed_at
    FROM job_runs WHERE job_state = 'FAILED' AND error_message <> ''
),
g AS (
    SELECT *, CASE WHEN failed_at - lag(failed_at) OVER (PARTITION BY template ORDER BY failed_at)
                        <= INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS begins
    FROM f WHERE failed_at IS NOT NULL
),
i AS (
    SELECT *, sum(begins) OVER (PARTITION BY template ORDER BY failed_at ROWS UNBOUNDED PRECEDING) AS incident FROM g
)
SELECT template, min(failed_at) AS first_failure, max(failed_at) AS last_failure,
       count(*)::BIGINT AS failures, count(DISTINCT job_name)::BIGINT AS jobs
FROM i GROUP BY template, incident
