-- Batches of queue 'wagers' under a 1000 ms time limit and a cap of 1000 messages.
WITH slotted AS (
  SELECT seq, (epoch_us(enqueued_at) // 1000) // 1000 AS slot FROM queue_log WHERE queue = 'wagers'
), chunked AS (
  SELECT *, (row_number() OVER (PARTITION BY slot ORDER BY seq) - 1) // 1000 AS chunk FROM slotted
)
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_rows FROM chunked GROUP BY slot, chunk
