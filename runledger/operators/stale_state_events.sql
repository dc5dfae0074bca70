-- Matched events whose announced state differs from the run's current snapshot state.
WITH ok AS MATERIALIZED (
    SELECT * FROM bus_events
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
v AS (
    SELECT delivery_id, received_at,
           json_extract_string(body, '$.detail.jobName') AS job_name,
           json_extract_string(body, '$.detail.jobRunId') AS job_run_id,
           CASE WHEN json_type(body, '$.detail.state') = 'VARCHAR' THEN json_extract_string(body, '$.detail.state') END AS state
    FROM ok
    WHERE json_type(body, '$.source') = 'VARCHAR' AND json_extract_string(body, '$.source') = 'aws.glue'
      AND json_type(body, '$."detail-type"') = 'VARCHAR'
      AND json_extract_string(body, '$."detail-type"') = 'Glue Job State Change'
      AND json_type(body, '$.detail.jobName') = 'VARCHAR' AND json_extract_string(body, '$.detail.jobName') <> ''
      AND json_type(body, '$.detail.jobRunId') = 'VARCHAR' AND json_extract_string(body, '$.detail.jobRunId') <> ''
),
cur AS (
    SELECT id, name, state FROM (
        SELECT json_extract_string(payload, '$.Id') AS id,
               CASE WHEN json_type(payload, '$.JobName') = 'VARCHAR' THEN json_extract_string(payload, '$.JobName') END AS name,
               CASE WHEN json_type(payload, '$.JobRunState') = 'VARCHAR' THEN json_extract_string(payload, '$.JobRunState') END AS state,
               row_number() OVER (PARTITION BY json_extract_string(payload, '$.Id') ORDER BY seq DESC, snapshot_id DESC) AS rn
        FROM run_snapshots
        WHERE coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.Id') = 'VARCHAR', false)
    ) WHERE rn = 1
),
s AS (
    SELECT v.delivery_id, v.received_at, v.job_run_id, v.state AS event_state, c.state AS current_state
    FROM v JOIN cur c ON c.id = v.job_run_id AND c.name = v.job_name
    WHERE v.state IS NOT NULL AND v.state IS DISTINCT FROM c.state
)
SELECT delivery_id, job_run_id, event_state, current_state
FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY received_at, job_run_id) AS rn FROM s)
WHERE rn = 1
