-- Envelope ids stored on more than one outbox row.
SELECT id, count(*) AS n_rows, count(DISTINCT outbox_id) AS n_outbox_ids
FROM outbox WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
