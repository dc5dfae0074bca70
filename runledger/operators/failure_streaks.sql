-- Current and longest streak of consecutive FAILED runs per job, runs in start order.
WITH r AS (
    SELECT job_name, job_run_id, started_on, job_state = 'FAILED' AS failed,
           row_number() OVER (PARTITION BY job_name ORDER BY started_on, job_run_id) AS pos,
           count(*) OVER (PARTITION BY job_name) AS n
    FROM job_runs WHERE started_on IS NOT NULL
),
k AS (
    SELECT *, pos - row_number() OVER (PARTITION BY job_name, failed ORDER BY pos) AS grp FROM r
),
s AS (
    SELECT job_name, grp, count(*) AS len, min(pos) AS first_pos, max(pos) AS last_pos,
           arg_min(started_on, pos) AS start, max(n) AS n
    FROM k WHERE failed GROUP BY job_name, grp
)
SELECT job_name,
       coalesce(max(len) FILTER (WHERE last_pos = n), 0)::BIGINT AS current_streak,
       max(len)::BIGINT AS longest_streak,
       arg_min(start, (-len, first_pos)) AS longest_streak_start
FROM s GROUP BY job_name
