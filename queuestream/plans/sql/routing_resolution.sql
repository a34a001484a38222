-- Each (exchange, routing_key) of the log resolved against the bindings.
WITH bound AS (
  SELECT exchange, routing_key, list_sort(list(DISTINCT queue)) AS bound_queues FROM queue_bindings GROUP BY ALL
)
SELECT l.exchange, l.routing_key, count(*) AS n_messages,
       coalesce(any_value(b.bound_queues), []::VARCHAR[]) AS bound_queues,
       any_value(b.bound_queues) IS NULL AS unroutable,
       count(*) FILTER (WHERE b.bound_queues IS NULL OR NOT list_contains(b.bound_queues, l.queue)) AS n_misrouted
FROM queue_log l LEFT JOIN bound b ON l.exchange = b.exchange AND l.routing_key = b.routing_key
GROUP BY l.exchange, l.routing_key
