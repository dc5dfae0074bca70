-- Most runs of each job occupying one instant (horizon 2024-03-10 00:00 UTC), earliest such instant.
WITH iv AS (
    SELECT job_name, started_on AS s, coalesce(completed_on, TIMESTAMPTZ '2024-03-10 00:00:00+00') AS e
    FROM job_runs WHERE started_on IS NOT NULL
),
ok AS (SELECT * FROM iv WHERE e > s),
ev AS (
    SELECT job_name, s AS t, 1 AS d FROM ok UNION ALL SELECT job_name, e AS t, -1 AS d FROM ok
),
lvl AS (
    SELECT job_name, t, sum(d) OVER (PARTITION BY job_name ORDER BY t, d ROWS UNBOUNDED PRECEDING) AS level FROM ev
)
SELECT job_name, max(level)::BIGINT AS peak_runs, arg_max(t, (level, -epoch_us(t))) AS peak_at
FROM lvl GROUP BY job_name
