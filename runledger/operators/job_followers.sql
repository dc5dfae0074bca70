-- Jobs that start within 10 minutes after another ended, at least 5 times and 3 times as often as by chance.
WITH r AS (
    SELECT * FROM job_runs WHERE started_on >= TIMESTAMPTZ '2024-02-15 00:00:00+00' AND started_on < TIMESTAMPTZ '2024-03-10 00:00:00+00'
),
jobs AS (SELECT job_name, count(*) AS starts, count(completed_on) AS ends FROM r GROUP BY 1),
pairs AS (
    SELECT a.job_name, b.job_name AS follower, count(DISTINCT b.job_run_id) AS follows
    FROM r a JOIN r b ON b.job_name <> a.job_name AND b.started_on >= a.completed_on AND b.started_on <= a.completed_on + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT p.job_name, follower, follows, a.ends, b.starts, follows / (a.ends * b.starts * 10 / (24 * 1440)) AS lift
FROM pairs p JOIN jobs a ON a.job_name = p.job_name JOIN jobs b ON b.job_name = follower
WHERE follows >= 5 AND follows * 24 * 1440 >= 3 * 10 * a.ends * b.starts
