-- Daily delivery delay from envelope time to receipt, with exact quantiles and late counts.
WITH ok AS MATERIALIZED (
    SELECT * FROM bus_events
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
e AS (
    SELECT received_at,
           CASE WHEN json_type(body, '$.time') = 'VARCHAR' THEN try_cast(json_extract_string(body, '$.time') AS TIMESTAMPTZ) END AS t
    FROM ok
),
l AS (
    SELECT (t AT TIME ZONE 'UTC')::DATE AS day, (epoch_us(received_at) - epoch_us(t)) / 1000000.0 AS lag
    FROM e WHERE t IS NOT NULL
),
r AS (
    SELECT day, lag, row_number() OVER (PARTITION BY day ORDER BY lag) AS pos, count(*) OVER (PARTITION BY day) AS n FROM l
)
SELECT day, max(n)::BIGINT AS deliveries,
       min(lag) FILTER (WHERE pos * 100 >= n * 50)::DOUBLE AS p50_seconds,
       min(lag) FILTER (WHERE pos * 100 >= n * 95)::DOUBLE AS p95_seconds,
       max(lag)::DOUBLE AS max_seconds,
       count(*) FILTER (WHERE lag > 3600)::BIGINT AS late_deliveries
FROM r GROUP BY day
