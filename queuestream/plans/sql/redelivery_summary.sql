-- Redelivered flags and repeats of an earlier body, per queue.
WITH firsts AS (SELECT body, min(seq) AS first_seq FROM queue_log WHERE body IS NOT NULL GROUP BY body)
SELECT q.queue, count(*) AS n_messages, count(*) FILTER (WHERE q.redelivered) AS n_redelivered,
       count(*) FILTER (WHERE f.first_seq < q.seq) AS n_repeats,
       count(*) FILTER (WHERE f.first_seq < q.seq AND NOT q.redelivered) AS n_repeats_unflagged
FROM queue_log q LEFT JOIN firsts f ON q.body = f.body GROUP BY q.queue
