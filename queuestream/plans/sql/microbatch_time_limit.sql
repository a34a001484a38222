-- Stored batch of every message: 1000 ms slot, chunks of 1000 messages.
SELECT queue, seq, (epoch_us(enqueued_at) // 1000) // 1000 AS slot,
       ((row_number() OVER (PARTITION BY queue, (epoch_us(enqueued_at) // 1000) // 1000 ORDER BY seq) - 1) // 1000)::INTEGER AS chunk
FROM queue_log
