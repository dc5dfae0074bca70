-- An existing run table is left as it is: its rows unchanged.
SELECT * FROM job_runs
