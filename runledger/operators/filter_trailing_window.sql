-- Stored runs started at or after 2024-03-01 07:00 UTC.
SELECT * FROM job_runs WHERE started_on >= TIMESTAMPTZ '2024-03-01 07:00:00+00'
