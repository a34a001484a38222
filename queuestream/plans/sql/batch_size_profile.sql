-- How full the batches of each queue are (1000 ms, 1000 messages).
WITH slotted AS (
  SELECT queue, seq, (epoch_us(enqueued_at) // 1000) // 1000 AS slot FROM queue_log
), chunked AS (
  SELECT *, (row_number() OVER (PARTITION BY queue, slot ORDER BY seq) - 1) // 1000 AS chunk FROM slotted
), sizes AS (SELECT queue, count(*) AS n FROM chunked GROUP BY queue, slot, chunk)
SELECT queue, count(*) AS n_batches, sum(n)::BIGINT AS n_messages, min(n) AS min_rows, max(n) AS max_rows,
       sum(n) / count(*) AS avg_rows, count(*) FILTER (WHERE n = 1000) AS full_batches
FROM sizes GROUP BY queue
