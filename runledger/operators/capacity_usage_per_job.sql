-- Billed capacity-seconds and capacity x duration per job and UTC start date.
SELECT job_name, (started_on AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS runs,
       sum(dpu_seconds)::DECIMAL(38,4) AS dpu_seconds,
       sum(CASE WHEN max_capacity IS NOT NULL AND execution_time_seconds IS NOT NULL
                THEN max_capacity * execution_time_seconds END)::DECIMAL(38,4) AS capacity_seconds
FROM job_runs WHERE started_on IS NOT NULL
GROUP BY 1, 2
