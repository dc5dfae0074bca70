-- The stored run table as it is.
SELECT * FROM job_runs
