WITH readings AS (
  SELECT * FROM consumer_batches WHERE first_seq IS NOT NULL AND last_seq IS NOT NULL
), reached AS (
  SELECT queue, max(last_seq) AS last_seq FROM readings GROUP BY queue
), counted AS (
  SELECT m.seq, m.queue, count(r.record_id) AS n_reads, count(r.committed_at) AS n_commits
  FROM queue_log m
  LEFT JOIN readings r ON r.queue = m.queue AND m.seq BETWEEN r.first_seq AND r.last_seq
  GROUP BY m.seq, m.queue
)
SELECT c.seq, c.queue, c.n_reads, c.n_commits,
       CASE WHEN c.n_commits > 1 THEN 'repeated' ELSE 'lost' END AS finding
FROM counted c
JOIN reached USING (queue)
WHERE c.n_commits > 1 OR (c.n_commits = 0 AND c.seq <= reached.last_seq)
