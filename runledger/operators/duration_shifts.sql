-- The run of each job from which its successful runs' durations shifted most.
WITH r AS (
    SELECT job_name, started_on, (execution_time_seconds * 100)::HUGEINT AS d, execution_time_seconds::DOUBLE AS x,
           row_number() OVER w AS i, sum((execution_time_seconds * 100)::HUGEINT) OVER w AS s
    FROM job_runs WHERE job_state = 'SUCCEEDED' AND started_on IS NOT NULL AND execution_time_seconds IS NOT NULL
    WINDOW w AS (PARTITION BY job_name ORDER BY started_on, job_run_id ROWS UNBOUNDED PRECEDING)
),
j AS (
    SELECT job_name, count(*) AS n, sum(d) AS total, stddev_pop(x) AS sd FROM r GROUP BY 1 HAVING min(d) < max(d)
),
k AS (
    SELECT job_name, n, total, sd, i, s::HUGEINT AS s, abs(n * s::HUGEINT - i * total::HUGEINT) AS away,
           row_number() OVER (PARTITION BY job_name ORDER BY abs(n * s::HUGEINT - i * total::HUGEINT) DESC, i) AS best
    FROM r JOIN j USING (job_name) WHERE i < n
)
SELECT k.job_name, r.started_on AS shifted_at, k.i::BIGINT AS runs_before, (n - k.i)::BIGINT AS runs_after,
       (((2 * k.s + k.i) // (2 * k.i))::DECIMAL(12, 0) / 100)::DECIMAL(12, 2) AS avg_before,
       (((2 * (total - k.s) + (n - k.i))::HUGEINT // (2 * (n - k.i)))::DECIMAL(12, 0) / 100)::DECIMAL(12, 2) AS avg_after,
       away::DOUBLE / 100 / n / (sd * sqrt(n)) AS strength
FROM k JOIN r ON r.job_name = k.job_name AND r.i = k.i + 1 WHERE best = 1
