WITH bound AS (
  SELECT DISTINCT exchange, routing_key, queue FROM queue_bindings WHERE vhost = '/'
)
SELECT coalesce(b.queue, 'unrouted') AS queue, m.seq, m.enqueued_at, m.body
FROM queue_log m
LEFT JOIN bound b ON b.exchange = m.exchange AND b.routing_key = m.routing_key
