-- Success rate per job over the window before 2024-03-08 07:00 UTC.
SELECT job_name, count(*)::BIGINT AS total_runs,
       count(*) FILTER (WHERE job_state = 'SUCCEEDED')::BIGINT AS success_count,
       (count(*) FILTER (WHERE job_state = 'SUCCEEDED'))::DOUBLE / count(*)::DOUBLE * 100 AS success_rate
FROM job_runs WHERE started_on >= TIMESTAMPTZ '2024-03-01 07:00:00+00'
GROUP BY job_name
