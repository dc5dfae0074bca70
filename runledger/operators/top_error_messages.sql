-- The 20 most frequent exact error texts of the window before 2024-03-08 07:00 UTC.
WITH m AS (
    SELECT error_message, count(*)::BIGINT AS occurrences, count(DISTINCT job_name)::BIGINT AS jobs,
           max(started_on) AS last_seen
    FROM job_runs
    WHERE started_on >= TIMESTAMPTZ '2024-03-01 07:00:00+00' AND error_message IS NOT NULL AND error_message <> ''
    GROUP BY error_message
)
SELECT (row_number() OVER (ORDER BY occurrences DESC, error_message COLLATE "binary"))::INTEGER AS rank,
       error_message, occurrences, jobs, last_seen
FROM m ORDER BY rank LIMIT 20
