-- First receipt of each delivered event.
SELECT delivery_id, received_at, body
FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY received_at, body) AS rn FROM bus_events)
WHERE rn = 1
