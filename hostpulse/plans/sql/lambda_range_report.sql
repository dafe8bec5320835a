-- Services 1-4 over the batch view plus the speed view moved to minutes,
-- minute starts in 01/03/2026 23:00 (1772406000) .. 02/03/2026 00:30 (1772411400).
WITH stacked AS (
  SELECT serviceName AS service_id, "timestamp" AS bucket_ts, cpu AS s_cpu, peakCpu AS p_cpu,
         ramTotal AS s_rt, peakRamTotal AS p_rt, ramFree AS s_rf, peakRamFree AS p_rf,
         diskTotal AS s_dt, peakDiskTotal AS p_dt, diskFree AS s_df, peakDiskFree AS p_df, "count" AS n
  FROM minute_view
  UNION ALL
  SELECT serviceName, "timestamp" - ((("timestamp" % 60) + 60) % 60), CPU, CAST(NULL AS DOUBLE),
         RamTotal, peakRamTotal, RamFree, peakRamFree, DiskTotal, peakDiskTotal, DiskFree, peakDiskFree, "count"
  FROM second_view
)
SELECT service_id,
       sum(s_cpu) / sum(n) AS avg_cpu, greatest(coalesce(max(p_cpu), 0), 0) AS peak_cpu,
       sum(s_rt) / sum(n) AS avg_ram_total, greatest(coalesce(max(p_rt), 0), 0) AS peak_ram_total,
       sum(s_rf) / sum(n) AS avg_ram_free, greatest(coalesce(max(p_rf), 0), 0) AS peak_ram_free,
       sum(s_dt) / sum(n) AS avg_disk_total, greatest(coalesce(max(p_dt), 0), 0) AS peak_disk_total,
       sum(s_df) / sum(n) AS avg_disk_free, greatest(coalesce(max(p_df), 0), 0) AS peak_disk_free,
       CAST(sum(n) AS BIGINT) AS sample_count
FROM stacked
WHERE bucket_ts BETWEEN 1772406000 AND 1772411400 AND service_id IN (1, 2, 3, 4)
GROUP BY service_id
ORDER BY service_id
