-- Time left for runs that are running at 2024-03-10 00:00 UTC, from their job's survival curve.
WITH used AS (
    SELECT job_run_id, job_name, started_on, completed_on, TIMESTAMPTZ '2024-03-10 00:00:00+00' AS horizon,
           (completed_on IS NULL OR completed_on > horizon) AS running
    FROM job_runs
    WHERE started_on <= horizon
      AND (completed_on >= started_on OR completed_on IS NULL AND job_state IN ('STARTING', 'RUNNING', 'STOPPING', 'WAITING'))
),
lengths AS (
    SELECT job_run_id, job_name, running, epoch_us(CASE WHEN running THEN horizon ELSE completed_on END) - epoch_us(started_on) AS length
    FROM used
),
points AS (
    SELECT job_name, length, count(*) FILTER (NOT running) AS ended,
           sum(count(*)) OVER (PARTITION BY job_name ORDER BY length DESC) AS reached
    FROM lengths GROUP BY job_name, length
),
curve AS (
    SELECT job_name, length, product(1 - ended / reached) OVER (PARTITION BY job_name ORDER BY length) AS share FROM points
)
SELECT r.job_run_id, r.job_name, r.length / 1e6 AS elapsed_seconds, c.share AS share_longer,
       ((SELECT min(t.length) FROM curve t WHERE t.job_name = r.job_name AND t.share <= c.share / 2 + 1e-9) - r.length) / 1e6 AS seconds_left
FROM lengths r JOIN curve c ON c.job_name = r.job_name AND c.length = r.length
WHERE r.running
