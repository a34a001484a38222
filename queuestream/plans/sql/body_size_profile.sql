-- Body sizes per queue, in code points and UTF-8 bytes.
SELECT queue, count(*) AS n_messages, count(*) FILTER (WHERE body IS NULL) AS n_null_bodies,
       min(length(body))::INTEGER AS min_chars, max(length(body))::INTEGER AS max_chars,
       avg(length(body)) AS avg_chars, coalesce(sum(strlen(body)), 0)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE strlen(body) > 4096) AS n_over_4096_bytes
FROM queue_log GROUP BY queue
