-- Each queue batched under the limits of its default-exchange binding (defaults 1000 and 2000 ms).
WITH limits AS (
  SELECT q.queue, coalesce(min(b.max_messages), 1000)::INTEGER AS max_messages,
         coalesce(min(b.time_limit_ms), 2000)::INTEGER AS time_limit_ms
  FROM (SELECT DISTINCT queue FROM queue_log) q
  LEFT JOIN queue_bindings b ON b.exchange = '' AND b.queue = q.queue GROUP BY q.queue
), slotted AS (
  SELECT l.queue, l.seq, m.max_messages, m.time_limit_ms, (epoch_us(l.enqueued_at) // 1000) // m.time_limit_ms AS slot
  FROM queue_log l JOIN limits m ON l.queue = m.queue
), chunked AS (
  SELECT *, (row_number() OVER (PARTITION BY queue, slot ORDER BY seq) - 1) // max_messages AS chunk FROM slotted
)
SELECT queue, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_rows,
       any_value(max_messages) AS max_messages, any_value(time_limit_ms) AS time_limit_ms
FROM chunked GROUP BY queue, slot, chunk
