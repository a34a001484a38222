-- Messages of the queue named exactly 'wagers'.
SELECT seq, enqueued_at, body FROM queue_log WHERE queue = 'wagers'
