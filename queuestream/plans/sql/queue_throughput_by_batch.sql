SELECT b.record_id, b.queue, b.batch_id,
       count(m.seq) AS n_messages,
       coalesce(sum(octet_length(encode(m.body))), 0)::BIGINT AS n_bytes,
       (max(epoch_us(m.enqueued_at)) - min(epoch_us(m.enqueued_at))) / 1000 AS gather_ms,
       avg(epoch_us(b.read_at) - epoch_us(m.enqueued_at)) / 1000 AS avg_wait_ms,
       max(epoch_us(b.read_at) - epoch_us(m.enqueued_at)) / 1000 AS max_wait_ms,
       (epoch_us(any_value(b.committed_at)) - epoch_us(any_value(b.read_at))) / 1000 AS process_ms
FROM consumer_batches b
LEFT JOIN queue_log m ON m.queue = b.queue AND m.seq BETWEEN b.first_seq AND b.last_seq
GROUP BY b.record_id, b.queue, b.batch_id
