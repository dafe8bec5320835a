-- The last known level of every service at the end of every hour, looked up one by one.
WITH hours AS (
  SELECT unnest(range(min(timestamp) // 3600 * 3600, max(timestamp) + 1, 3600)) AS hour_ts FROM minute_view
),
levels AS (
  SELECT h.hour_ts, v.serviceName,
    max(v.timestamp) >= h.hour_ts AS reporting,
    max_by([ramTotal / count, ramFree / count], timestamp) FILTER (count > 0 AND ramTotal > 0) AS ram,
    max_by([diskTotal / count, diskFree / count], timestamp) FILTER (count > 0 AND diskTotal > 0) AS disk
  FROM hours h JOIN minute_view v ON v.timestamp < h.hour_ts + 3600
  GROUP BY h.hour_ts, v.serviceName
)
SELECT hour_ts, count(*) AS services, count(*) FILTER (NOT reporting) AS silent_services,
  coalesce(sum(ram[1]), 0) AS ram_total, coalesce(sum(ram[2]), 0) AS ram_free,
  coalesce(sum(disk[1]), 0) AS disk_total, coalesce(sum(disk[2]), 0) AS disk_free
FROM levels GROUP BY hour_ts
