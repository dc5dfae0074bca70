-- Decoded state-change envelopes: text members only, malformed when the body is not a JSON object.
WITH ok AS MATERIALIZED (
    SELECT * FROM bus_events
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
bad AS (
    SELECT * FROM bus_events
    WHERE NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT delivery_id, received_at, false AS malformed,
       CASE WHEN json_type(body, '$.source') = 'VARCHAR' THEN json_extract_string(body, '$.source') END AS source,
       CASE WHEN json_type(body, '$."detail-type"') = 'VARCHAR' THEN json_extract_string(body, '$."detail-type"') END AS detail_type,
       CASE WHEN json_type(body, '$.detail.jobName') = 'VARCHAR' THEN json_extract_string(body, '$.detail.jobName') END AS job_name,
       CASE WHEN json_type(body, '$.detail.jobRunId') = 'VARCHAR' THEN json_extract_string(body, '$.detail.jobRunId') END AS job_run_id,
       CASE WHEN json_type(body, '$.detail.state') = 'VARCHAR' THEN json_extract_string(body, '$.detail.state') END AS state,
       CASE WHEN json_type(body, '$.time') = 'VARCHAR' THEN try_cast(json_extract_string(body, '$.time') AS TIMESTAMPTZ) END AS event_time
FROM ok
UNION ALL
SELECT delivery_id, received_at, true, NULL, NULL, NULL, NULL, NULL, NULL::TIMESTAMPTZ FROM bad
