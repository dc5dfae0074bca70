-- Time from each FAILED run to the job's next SUCCEEDED run, per job.
WITH r AS (
    SELECT job_name, job_run_id, started_on, job_state FROM job_runs WHERE started_on IS NOT NULL
),
f AS (
    SELECT a.job_name, a.job_run_id, a.started_on,
           (SELECT min(b.started_on) FROM r b
             WHERE b.job_name = a.job_name AND b.job_state = 'SUCCEEDED'
               AND (b.started_on > a.started_on OR (b.started_on = a.started_on AND b.job_run_id > a.job_run_id))) AS nxt
    FROM r a WHERE a.job_state = 'FAILED'
)
SELECT job_name, count(*)::BIGINT AS failed_runs, count(nxt)::BIGINT AS recovered_runs,
       avg((epoch_us(nxt) - epoch_us(started_on)) / 1000000.0)::DOUBLE AS avg_recovery_seconds,
       max((epoch_us(nxt) - epoch_us(started_on)) / 1000000.0)::DOUBLE AS max_recovery_seconds
FROM f GROUP BY job_name
