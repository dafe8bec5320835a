WITH readings AS (
  SELECT service_id, ts, max(ram_total_bytes) AS rt, max(ram_free_bytes) AS rf, max(disk_total_bytes) AS dt, max(disk_free_bytes) AS df
  FROM host_counters GROUP BY service_id, ts
)
SELECT s.*, r.ts AS reading_ts, r.rt / 1073741824 AS host_ram_total, r.rf / 1073741824 AS host_ram_free,
  r.dt / 1073741824 AS host_disk_total, r.df / 1073741824 AS host_disk_free
FROM samples s ASOF LEFT JOIN readings r ON s.service_id = r.service_id AND s.ts >= r.ts
