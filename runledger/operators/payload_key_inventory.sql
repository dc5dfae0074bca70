-- Top-level payload keys: payloads holding each, how often null, and whether it is mapped.
WITH k AS (
    SELECT unnest(json_keys(payload)) AS key_name, payload FROM run_snapshots
    WHERE coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false)
)
SELECT key_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE json_type(payload, '$."' || key_name || '"') = 'NULL')::BIGINT AS null_rows,
       key_name IN ('JobName', 'Id', 'JobRunState', 'StartedOn', 'CompletedOn', 'ExecutionTime', 'ErrorMessage',
                    'MaxCapacity', 'AllocatedCapacity', 'DPUSeconds') AS mapped
FROM k GROUP BY key_name
