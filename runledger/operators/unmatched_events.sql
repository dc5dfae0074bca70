-- Valid events whose run is unknown or known under another job name, one row per delivery id.
WITH ok AS MATERIALIZED (
    SELECT * FROM bus_events
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
v AS (
    SELECT delivery_id, received_at,
           json_extract_string(body, '$.detail.jobName') AS job_name,
           json_extract_string(body, '$.detail.jobRunId') AS job_run_id
    FROM ok
    WHERE json_type(body, '$.source') = 'VARCHAR' AND json_extract_string(body, '$.source') = 'aws.glue'
      AND json_type(body, '$."detail-type"') = 'VARCHAR'
      AND json_extract_string(body, '$."detail-type"') = 'Glue Job State Change'
      AND json_type(body, '$.detail.jobName') = 'VARCHAR' AND json_extract_string(body, '$.detail.jobName') <> ''
      AND json_type(body, '$.detail.jobRunId') = 'VARCHAR' AND json_extract_string(body, '$.detail.jobRunId') <> ''
),
cur AS (
    SELECT id, name FROM (
        SELECT json_extract_string(payload, '$.Id') AS id,
               CASE WHEN json_type(payload, '$.JobName') = 'VARCHAR' THEN json_extract_string(payload, '$.JobName') END AS name,
               row_number() OVER (PARTITION BY json_extract_string(payload, '$.Id') ORDER BY seq DESC, snapshot_id DESC) AS rn
        FROM run_snapshots
        WHERE coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.Id') = 'VARCHAR', false)
    ) WHERE rn = 1
),
u AS (
    SELECT v.delivery_id, v.received_at, v.job_name, v.job_run_id,
           CASE WHEN c.id IS NULL THEN 'unknown_run' ELSE 'name_mismatch' END AS reason,
           c.name AS snapshot_job_name
    FROM v LEFT JOIN cur c ON c.id = v.job_run_id
    WHERE c.id IS NULL OR c.name IS DISTINCT FROM v.job_name
)
SELECT delivery_id, job_name, job_run_id, reason, snapshot_job_name
FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY received_at, job_run_id) AS rn FROM u)
WHERE rn = 1
