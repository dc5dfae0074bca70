-- Stored runs whose current snapshot carries another job name.
WITH cur AS (
    SELECT id, name FROM (
        SELECT json_extract_string(payload, '$.Id') AS id,
               CASE WHEN json_type(payload, '$.JobName') IN ('NULL') OR json_type(payload, '$.JobName') IS NULL THEN NULL
                    WHEN json_type(payload, '$.JobName') = 'VARCHAR' THEN json_extract_string(payload, '$.JobName')
                    ELSE json_extract(payload, '$.JobName')::VARCHAR END AS name,
               row_number() OVER (PARTITION BY json_extract_string(payload, '$.Id') ORDER BY seq DESC, snapshot_id DESC) AS rn
        FROM run_snapshots
        WHERE coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.Id') = 'VARCHAR', false)
    ) WHERE rn = 1
)
SELECT r.job_run_id, r.job_name AS stored_name, c.name AS current_name
FROM job_runs r JOIN cur c ON c.id = r.job_run_id
WHERE r.job_name IS DISTINCT FROM c.name
