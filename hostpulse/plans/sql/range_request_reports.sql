-- Every valid stored request answered from the minute view (services 1-4, closed range of minute starts).
WITH cleaned AS (
  SELECT request_id,
         regexp_replace(start_text, '^\s+|\s+$', '', 'g') AS s,
         regexp_replace(end_text, '^\s+|\s+$', '', 'g') AS e
  FROM report_requests
), parts AS (
  SELECT request_id,
         regexp_extract(s, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2})$', ['d', 'm', 'y', 'hh', 'mi']) AS sp,
         regexp_extract(e, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2})$', ['d', 'm', 'y', 'hh', 'mi']) AS ep
  FROM cleaned
), stamps AS (
  SELECT request_id,
         CAST(epoch(try_cast(printf('%s-%02d-%02d %02d:%02d:00', sp.y, try_cast(sp.m AS INT), try_cast(sp.d AS INT),
                                    try_cast(sp.hh AS INT), try_cast(sp.mi AS INT)) AS TIMESTAMP)) AS BIGINT) AS lo,
         CAST(epoch(try_cast(printf('%s-%02d-%02d %02d:%02d:00', ep.y, try_cast(ep.m AS INT), try_cast(ep.d AS INT),
                                    try_cast(ep.hh AS INT), try_cast(ep.mi AS INT)) AS TIMESTAMP)) AS BIGINT) AS hi
  FROM parts
)
SELECT r.request_id, v.serviceName AS service_id,
       sum(cpu) / sum("count") AS avg_cpu, greatest(coalesce(max(peakCpu), 0), 0) AS peak_cpu,
       sum(ramTotal) / sum("count") AS avg_ram_total, greatest(coalesce(max(peakRamTotal), 0), 0) AS peak_ram_total,
       sum(ramFree) / sum("count") AS avg_ram_free, greatest(coalesce(max(peakRamFree), 0), 0) AS peak_ram_free,
       sum(diskTotal) / sum("count") AS avg_disk_total, greatest(coalesce(max(peakDiskTotal), 0), 0) AS peak_disk_total,
       sum(diskFree) / sum("count") AS avg_disk_free, greatest(coalesce(max(peakDiskFree), 0), 0) AS peak_disk_free,
       CAST(sum("count") AS BIGINT) AS sample_count
FROM stamps AS r
JOIN minute_view AS v ON v."timestamp" BETWEEN r.lo AND r.hi
WHERE r.lo IS NOT NULL AND r.hi IS NOT NULL AND r.hi >= r.lo AND v.serviceName IN (1, 2, 3, 4)
GROUP BY r.request_id, v.serviceName
