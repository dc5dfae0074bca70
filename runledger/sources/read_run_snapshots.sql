-- Highest (seq, snapshot_id) snapshot per text payload Id.
WITH k AS (
    SELECT json_extract_string(payload, '$.Id') AS job_run_id, seq, snapshot_id, captured_at, payload
    FROM run_snapshots
    WHERE coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.Id') = 'VARCHAR', false)
)
SELECT job_run_id, seq, snapshot_id, captured_at, payload
FROM (SELECT *, row_number() OVER (PARTITION BY job_run_id ORDER BY seq DESC, snapshot_id DESC) AS rn FROM k)
WHERE rn = 1
