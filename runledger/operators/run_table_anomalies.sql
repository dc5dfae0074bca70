-- Stored runs whose fields contradict each other or the usual state spelling.
SELECT job_run_id, 'no_start' AS issue FROM job_runs WHERE started_on IS NULL
UNION ALL SELECT job_run_id, 'ends_before_start' FROM job_runs WHERE completed_on < started_on
UNION ALL SELECT job_run_id, 'final_without_end' FROM job_runs
    WHERE job_state IN ('SUCCEEDED', 'FAILED', 'STOPPED', 'TIMEOUT', 'ERROR') AND completed_on IS NULL
UNION ALL SELECT job_run_id, 'active_with_end' FROM job_runs
    WHERE job_state IN ('STARTING', 'RUNNING', 'STOPPING', 'WAITING') AND completed_on IS NOT NULL
UNION ALL SELECT job_run_id, 'state_not_upper' FROM job_runs WHERE job_state <> upper(job_state)
UNION ALL SELECT job_run_id, 'negative_duration' FROM job_runs WHERE execution_time_seconds < 0
