-- The first drain delivers every queue whole; the second delivers nothing.
SELECT 1 AS run, queue, count(*) AS n_rows, min(seq) AS min_seq, max(seq) AS max_seq FROM queue_log GROUP BY queue
