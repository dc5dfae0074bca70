-- Failures per job in the week before 2024-03-08 07:00 UTC against the week before that.
SELECT job_name,
       count(*) FILTER (WHERE job_state = 'FAILED' AND started_on >= TIMESTAMPTZ '2024-03-01 07:00:00+00')::BIGINT
           AS failures_this_week,
       count(*) FILTER (WHERE job_state = 'FAILED' AND started_on < TIMESTAMPTZ '2024-03-01 07:00:00+00')::BIGINT
           AS failures_last_week,
       (count(*) FILTER (WHERE job_state = 'FAILED' AND started_on >= TIMESTAMPTZ '2024-03-01 07:00:00+00')
        - count(*) FILTER (WHERE job_state = 'FAILED' AND started_on < TIMESTAMPTZ '2024-03-01 07:00:00+00'))::BIGINT
           AS change
FROM job_runs
WHERE started_on >= TIMESTAMPTZ '2024-02-23 07:00:00+00' AND started_on < TIMESTAMPTZ '2024-03-08 07:00:00+00'
GROUP BY job_name
