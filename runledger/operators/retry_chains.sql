-- Chains of runs in which each retries the failed one before within 30 minutes.
WITH RECURSIVE r AS (
    SELECT job_name, job_run_id, job_state, started_on, completed_on,
           row_number() OVER (PARTITION BY job_name ORDER BY started_on, job_run_id) AS n
    FROM job_runs WHERE started_on IS NOT NULL
),
tried AS (
    SELECT f.job_run_id AS failed, f.completed_on, f.job_name, min(s.n) AS n
    FROM r f JOIN r s ON s.job_name = f.job_name AND s.n > f.n AND s.started_on >= f.completed_on
    WHERE f.job_state = 'FAILED' GROUP BY ALL
),
link AS (
    SELECT s.job_run_id AS retry, arg_max(t.failed, (t.completed_on, t.failed)) AS failed
    FROM tried t JOIN r s ON s.job_name = t.job_name AND s.n = t.n
    WHERE s.started_on <= t.completed_on + INTERVAL 30 MINUTE GROUP BY 1
),
chain AS (
    SELECT failed AS first_id, retry AS last_id, 1 AS retries FROM link WHERE failed NOT IN (SELECT retry FROM link)
    UNION ALL
    SELECT first_id, retry, retries + 1 FROM chain JOIN link ON failed = last_id
)
SELECT a.job_run_id AS first_run_id, a.job_name, a.started_on AS first_started_on, retries::BIGINT AS retries,
       z.job_run_id AS last_run_id, z.job_state AS last_state, z.job_state = 'SUCCEEDED' AS recovered
FROM chain JOIN r a ON a.job_run_id = first_id JOIN r z ON z.job_run_id = last_id
WHERE last_id NOT IN (SELECT failed FROM link)
