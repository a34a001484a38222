-- Size, seq range, age span and distinct bodies per queue.
SELECT queue, count(*) AS n_messages, min(seq) AS min_seq, max(seq) AS max_seq,
       min(enqueued_at) AS oldest_enqueued_at, max(enqueued_at) AS newest_enqueued_at,
       count(DISTINCT body) AS n_distinct_bodies
FROM queue_log GROUP BY queue
