-- Each distinct (job name, run id) of valid events, matched against the current snapshot by both keys.
WITH ok AS MATERIALIZED (
    SELECT * FROM bus_events
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
v AS (
    SELECT DISTINCT json_extract_string(body, '$.detail.jobName') AS job_name,
                    json_extract_string(body, '$.detail.jobRunId') AS job_run_id
    FROM ok
    WHERE json_type(body, '$.source') = 'VARCHAR' AND json_extract_string(body, '$.source') = 'aws.glue'
      AND json_type(body, '$."detail-type"') = 'VARCHAR'
      AND json_extract_string(body, '$."detail-type"') = 'Glue Job State Change'
      AND json_type(body, '$.detail.jobName') = 'VARCHAR' AND json_extract_string(body, '$.detail.jobName') <> ''
      AND json_type(body, '$.detail.jobRunId') = 'VARCHAR' AND json_extract_string(body, '$.detail.jobRunId') <> ''
),
cur AS (
    SELECT json_extract_string(payload, '$.Id') AS id,
           CASE WHEN json_type(payload, '$.JobName') = 'VARCHAR' THEN json_extract_string(payload, '$.JobName') END AS name,
           seq, snapshot_id,
           row_number() OVER (PARTITION BY json_extract_string(payload, '$.Id') ORDER BY seq DESC, snapshot_id DESC) AS rn
    FROM run_snapshots
    WHERE coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.Id') = 'VARCHAR', false)
)
SELECT v.job_name, v.job_run_id, c.id IS NOT NULL AS matched, c.seq, c.snapshot_id
FROM v LEFT JOIN cur c ON c.rn = 1 AND c.id = v.job_run_id AND c.name = v.job_name
