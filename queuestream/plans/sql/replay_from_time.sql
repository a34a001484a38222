-- Queue 'wagers' from 2025-03-20T00:00:00Z onward.
SELECT seq, enqueued_at, body FROM queue_log
WHERE queue = 'wagers' AND enqueued_at >= TIMESTAMPTZ '2025-03-20 00:00:00+00'
