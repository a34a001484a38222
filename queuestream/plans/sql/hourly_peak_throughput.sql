-- Busiest UTC hour per queue and the mean load of its active hours.
WITH hourly AS (
  SELECT queue, date_trunc('hour', enqueued_at AT TIME ZONE 'UTC') AS hour, count(*) AS n
  FROM queue_log GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY queue ORDER BY n DESC, hour) AS r,
         count(*) OVER (PARTITION BY queue) AS active_hours, sum(n) OVER (PARTITION BY queue) AS total
  FROM hourly
)
SELECT queue, hour AS peak_hour, n AS peak_messages, active_hours, total / active_hours AS avg_per_active_hour
FROM ranked WHERE r = 1
