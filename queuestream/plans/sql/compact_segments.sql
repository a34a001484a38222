-- Compaction keeps every message unchanged.
SELECT seq, queue, exchange, routing_key, enqueued_at, redelivered, properties, body FROM queue_log
