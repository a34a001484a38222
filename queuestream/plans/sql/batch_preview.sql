-- The 20 lowest-seq messages of each batch of queue 'wagers' (1000 ms, 1000 messages).
WITH slotted AS (
  SELECT seq, body, (epoch_us(enqueued_at) // 1000) // 1000 AS slot FROM queue_log WHERE queue = 'wagers'
), chunked AS (
  SELECT *, (row_number() OVER (PARTITION BY slot ORDER BY seq) - 1) // 1000 AS chunk FROM slotted
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY slot, chunk ORDER BY seq) AS position,
         min(seq) OVER (PARTITION BY slot, chunk) AS batch_first_seq FROM chunked
)
SELECT batch_first_seq, position::INTEGER AS position, seq, body FROM ranked WHERE position <= 20
