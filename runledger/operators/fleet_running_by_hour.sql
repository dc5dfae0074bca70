-- Runs active in each hour from 2024-02-15 to 2024-03-10 UTC, and the capacity they held.
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2024-02-15 00:00:00+00', TIMESTAMPTZ '2024-03-09 23:00:00+00',
                                  INTERVAL 1 HOUR)) AS h
),
iv AS (
    SELECT started_on AS s, coalesce(completed_on, TIMESTAMPTZ '2024-03-10 00:00:00+00') AS e,
           coalesce(max_capacity, 0) AS cap
    FROM job_runs WHERE started_on IS NOT NULL
)
SELECT h AS hour_start, count(iv.s)::BIGINT AS active_runs, coalesce(sum(iv.cap), 0)::DECIMAL(18,2) AS active_capacity
FROM hours LEFT JOIN iv ON iv.e > iv.s AND iv.s < h + INTERVAL 1 HOUR AND iv.e > h
GROUP BY h
