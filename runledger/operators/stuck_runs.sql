-- Active runs without an end that started 24 hours or more before 2024-03-10 00:00 UTC.
SELECT job_run_id, job_name, job_state, started_on,
       (epoch_us(TIMESTAMPTZ '2024-03-10 00:00:00+00') - epoch_us(started_on)) / 3600000000.0 AS running_hours
FROM job_runs
WHERE completed_on IS NULL AND job_state IN ('STARTING', 'RUNNING', 'STOPPING', 'WAITING')
  AND started_on <= TIMESTAMPTZ '2024-03-09 00:00:00+00'
