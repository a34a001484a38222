-- Bodies carried by more than one message.
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_copies, count(DISTINCT queue) AS n_queues
FROM queue_log WHERE body IS NOT NULL GROUP BY body HAVING count(*) > 1
