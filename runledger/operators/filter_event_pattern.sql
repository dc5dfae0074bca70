-- Envelopes from source 'aws.glue' with detail type 'Glue Job State Change' (exact text).
WITH ok AS MATERIALIZED (
    SELECT * FROM bus_events
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
d AS (
    SELECT delivery_id, received_at, body FROM ok
    WHERE json_type(body, '$.source') = 'VARCHAR' AND json_extract_string(body, '$.source') = 'aws.glue'
      AND json_type(body, '$."detail-type"') = 'VARCHAR'
      AND json_extract_string(body, '$."detail-type"') = 'Glue Job State Change'
)
SELECT delivery_id, received_at,
       CASE WHEN json_type(body, '$.detail.jobName') = 'VARCHAR' THEN json_extract_string(body, '$.detail.jobName') END AS job_name,
       CASE WHEN json_type(body, '$.detail.jobRunId') = 'VARCHAR' THEN json_extract_string(body, '$.detail.jobRunId') END AS job_run_id,
       CASE WHEN json_type(body, '$.detail.state') = 'VARCHAR' THEN json_extract_string(body, '$.detail.state') END AS state
FROM d
