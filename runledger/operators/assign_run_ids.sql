-- Stored runs keep their id; new text Ids are numbered after the largest stored id in binary order.
WITH new_ids AS (
    SELECT DISTINCT json_extract_string(payload, '$.Id') AS job_run_id
    FROM run_snapshots
    WHERE coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.Id') = 'VARCHAR', false)
      AND json_extract_string(payload, '$.Id') NOT IN (SELECT job_run_id FROM job_runs)
)
SELECT job_run_id, id, false AS is_new FROM job_runs
UNION ALL
SELECT job_run_id,
       (coalesce((SELECT max(id) FROM job_runs), 0)
        + row_number() OVER (ORDER BY job_run_id COLLATE "binary"))::BIGINT AS id,
       true AS is_new
FROM new_ids
