-- Readings whose total ticks are lower than those of the reading before.
SELECT service_id, ts, total_ticks, previous_ts, previous_total_ticks
FROM (
  SELECT service_id, ts, total_ticks, lag(ts) OVER w AS previous_ts, lag(total_ticks) OVER w AS previous_total_ticks
  FROM host_counters WHERE total_ticks IS NOT NULL
  WINDOW w AS (PARTITION BY service_id ORDER BY ts, total_ticks)
)
WHERE total_ticks < previous_total_ticks
