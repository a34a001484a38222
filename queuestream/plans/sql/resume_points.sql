-- Restart point and replayed batches per consumer and queue.
WITH last AS (
  SELECT consumer, queue, max(batch_id) AS last_batch_id, count(*) AS n_commits FROM consumer_offsets GROUP BY ALL
), replayed AS (
  SELECT consumer, queue, count(*) AS n_replayed_batches FROM (
    SELECT consumer, queue, batch_id FROM consumer_offsets GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL
), latest AS (
  SELECT o.consumer, o.queue, o.committed_through,
         row_number() OVER (PARTITION BY o.consumer, o.queue ORDER BY o.committed_at DESC, o.commit_id DESC) AS r
  FROM consumer_offsets o JOIN last l ON o.consumer = l.consumer AND o.queue = l.queue AND o.batch_id = l.last_batch_id
)
SELECT l.consumer, l.queue, l.last_batch_id, l.last_batch_id + 1 AS next_batch_id,
       t.committed_through AS resume_after, l.n_commits, coalesce(r.n_replayed_batches, 0) AS n_replayed_batches
FROM last l JOIN latest t ON t.consumer = l.consumer AND t.queue = l.queue AND t.r = 1
LEFT JOIN replayed r ON r.consumer = l.consumer AND r.queue = l.queue
