-- Delivery ids received more than once.
SELECT delivery_id, count(*)::BIGINT AS deliveries, count(DISTINCT body)::BIGINT AS distinct_bodies,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM bus_events GROUP BY delivery_id HAVING count(*) > 1
