-- Error messages grouped by template (digit runs masked as '#').
SELECT regexp_replace(error_message, '[0-9]+', '#', 'g') AS template, count(*)::BIGINT AS runs,
       count(DISTINCT job_name)::BIGINT AS jobs, count(*) FILTER (WHERE job_state = 'FAILED')::BIGINT AS failed_runs
FROM job_runs WHERE error_message IS NOT NULL AND error_message <> ''
GROUP BY 1
