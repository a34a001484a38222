-- A main queue and its retry queue as one table.
SELECT seq, queue, enqueued_at, body FROM queue_log WHERE queue IN ('wagers', 'wagers.retry')
