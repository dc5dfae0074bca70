-- Runs, successes, failures and mean duration per job and UTC start date.
SELECT job_name, (started_on AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE job_state = 'SUCCEEDED')::BIGINT AS successes,
       count(*) FILTER (WHERE job_state = 'FAILED')::BIGINT AS failures,
       CASE WHEN count(execution_time_seconds) > 0 THEN
           (sign(sum((execution_time_seconds * 100)::HUGEINT))
            * ((2 * abs(sum((execution_time_seconds * 100)::HUGEINT)) + count(execution_time_seconds))
               // (2 * count(execution_time_seconds))))::DECIMAL(38,0) * 0.01
       END::DECIMAL(12,2) AS avg_execution_time_seconds
FROM job_runs WHERE started_on IS NOT NULL
GROUP BY 1, 2
