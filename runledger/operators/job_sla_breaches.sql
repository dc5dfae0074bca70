WITH used AS (
  SELECT CAST(started_on AT TIME ZONE 'UTC' AS DATE) AS day, job_run_id, job_name, execution_time_seconds
  FROM job_runs
  WHERE started_on IS NOT NULL AND execution_time_seconds IS NOT NULL
), days AS (
  SELECT DISTINCT job_name, day FROM used
), history AS (
  SELECT d.job_name, d.day, count(*) AS history_runs,
    list_sort(list(u.execution_time_seconds))[CAST((count(*) * 95 + 99) // 100 AS BIGINT)] AS history_limit
  FROM days d JOIN used u ON u.job_name = d.job_name AND u.day < d.day
  GROUP BY d.job_name, d.day
), timeouts AS (
  SELECT payload ->> '$.JobName' AS job_name,
    60 * arg_max(CAST(payload ->> '$.Timeout' AS BIGINT), (captured_at, snapshot_id)) AS timeout_seconds
  FROM run_snapshots
  WHERE json_valid(payload) AND json_type(payload, '$.JobName') = 'VARCHAR' AND json_type(payload, '$.Timeout') = 'UBIGINT'
    AND CAST(payload ->> '$.Timeout' AS BIGINT) BETWEEN 1 AND 2147483647
  GROUP BY 1
)
SELECT day, job_run_id, job_name, execution_time_seconds, history_limit, coalesce(history_runs, 0) AS history_runs, timeout_seconds,
  coalesce(execution_time_seconds > history_limit, FALSE) AS over_history,
  coalesce(execution_time_seconds >= timeout_seconds, FALSE) AS over_timeout
FROM used LEFT JOIN history USING (job_name, day) LEFT JOIN timeouts USING (job_name)
WHERE execution_time_seconds > history_limit OR execution_time_seconds >= timeout_seconds
