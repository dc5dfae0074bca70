-- Runs and failures by ISO weekday and UTC hour of start.
SELECT isodow(started_on AT TIME ZONE 'UTC')::INTEGER AS weekday, hour(started_on AT TIME ZONE 'UTC')::INTEGER AS hour,
       count(*)::BIGINT AS runs, count(*) FILTER (WHERE job_state = 'FAILED')::BIGINT AS failures,
       (count(*) FILTER (WHERE job_state = 'FAILED'))::DOUBLE / count(*)::DOUBLE AS failure_rate
FROM job_runs WHERE started_on IS NOT NULL
GROUP BY 1, 2
