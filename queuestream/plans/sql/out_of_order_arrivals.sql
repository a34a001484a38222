-- Messages enqueued before some lower-seq message of the same queue.
WITH scanned AS (
  SELECT seq, queue, enqueued_at,
         max(enqueued_at) OVER (PARTITION BY queue ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM queue_log
)
SELECT seq, queue, enqueued_at, (epoch_us(ahead) - epoch_us(enqueued_at)) / 1000.0 AS behind_ms
FROM scanned WHERE enqueued_at < ahead
