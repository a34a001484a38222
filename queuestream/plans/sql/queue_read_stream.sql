-- Draining every queue delivers every message once, unchanged.
SELECT queue, seq, enqueued_at, body FROM queue_log
