-- Batch view plus the speed view moved to minutes, regrouped, peaks floored at 0.
SELECT service_id, bucket_ts,
       sum(sum_cpu) AS sum_cpu, greatest(coalesce(max(peak_cpu), 0), 0) AS peak_cpu,
       sum(sum_ram_total) AS sum_ram_total, greatest(coalesce(max(peak_ram_total), 0), 0) AS peak_ram_total,
       sum(sum_ram_free) AS sum_ram_free, greatest(coalesce(max(peak_ram_free), 0), 0) AS peak_ram_free,
       sum(sum_disk_total) AS sum_disk_total, greatest(coalesce(max(peak_disk_total), 0), 0) AS peak_disk_total,
       sum(sum_disk_free) AS sum_disk_free, greatest(coalesce(max(peak_disk_free), 0), 0) AS peak_disk_free,
       CAST(sum(sample_count) AS BIGINT) AS sample_count
FROM (
  SELECT serviceName AS service_id, "timestamp" AS bucket_ts, cpu AS sum_cpu, peakCpu AS peak_cpu,
         ramTotal AS sum_ram_total, peakRamTotal AS peak_ram_total, ramFree AS sum_ram_free, peakRamFree AS peak_ram_free,
         diskTotal AS sum_disk_total, peakDiskTotal AS peak_disk_total, diskFree AS sum_disk_free,
         peakDiskFree AS peak_disk_free, "count" AS sample_count
  FROM minute_view
  UNION ALL
  SELECT serviceName, "timestamp" - ((("timestamp" % 60) + 60) % 60), CPU, CAST(NULL AS DOUBLE),
         RamTotal, peakRamTotal, RamFree, peakRamFree, DiskTotal, peakDiskTotal, DiskFree, peakDiskFree, "count"
  FROM second_view
) AS stacked
GROUP BY service_id, bucket_ts
