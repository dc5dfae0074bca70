-- Hours without a start, though two of the same hours in the three weeks before had one.
WITH starts AS (
  SELECT job_name, started_on, date_trunc('hour', started_on AT TIME ZONE 'UTC') AS hour
  FROM job_runs WHERE started_on < TIMESTAMPTZ '2024-03-10 00:00:00+00'
), expected AS (
  SELECT job_name, hour + n * INTERVAL 7 DAY AS hour
  FROM (SELECT DISTINCT job_name, hour FROM starts), (SELECT unnest([1, 2, 3]) AS n)
  GROUP BY ALL HAVING count(*) >= 1
), habits AS (
  SELECT e.job_name, e.hour FROM expected e
  WHERE e.hour + INTERVAL 1 HOUR <= TIMESTAMP '2024-03-10 00:00:00' AND 2 <= (
    SELECT count(DISTINCT s.hour) FROM starts s
    WHERE s.job_name = e.job_name AND s.hour IN (e.hour - INTERVAL 7 DAY, e.hour - INTERVAL 14 DAY, e.hour - INTERVAL 21 DAY))
)
SELECT h.job_name, h.hour AT TIME ZONE 'UTC' AS missed_hour,
  max(s.started_on) FILTER (WHERE s.hour < h.hour) AS previous_start,
  min(s.started_on) FILTER (WHERE s.hour > h.hour) AS next_start
FROM habits h JOIN starts s USING (job_name)
GROUP BY h.job_name, h.hour HAVING count(*) FILTER (WHERE s.hour = h.hour) = 0
