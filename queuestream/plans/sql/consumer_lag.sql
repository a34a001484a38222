-- Messages waiting beyond each consumer's committed position.
WITH pos AS (SELECT consumer, queue, max(committed_through) AS position FROM consumer_offsets GROUP BY ALL)
SELECT p.consumer, p.queue, p.position, count(l.seq) AS n_pending, min(l.enqueued_at) AS oldest_pending_at
FROM pos p LEFT JOIN queue_log l
  ON l.queue = p.queue AND (p.position IS NULL OR l.enqueued_at > p.position)
GROUP BY p.consumer, p.queue, p.position
