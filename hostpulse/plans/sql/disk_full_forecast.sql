-- Trend of each service's mean free disk, and the days until it reaches 0.
WITH points AS (
  SELECT serviceName AS service_id, "timestamp" AS ts, ("timestamp" - 1772150400) / 86400.0 AS day, diskFree / count AS free
  FROM minute_view WHERE count > 0 AND diskTotal > 0
), lines AS (
  SELECT service_id, count(*) AS minutes, max(ts) AS last_ts, regr_slope(free, day) AS gib_per_day,
         avg(free) + regr_slope(free, day) * (max(day) - avg(day)) AS free_gib
  FROM points GROUP BY service_id HAVING count(*) >= 2
)
SELECT *, CASE WHEN free_gib <= 0 THEN 0.0 WHEN gib_per_day < 0 THEN -free_gib / gib_per_day END AS days_left
FROM lines
