-- Stored minute view merged per key with the minute rollup of the samples.
SELECT service_id, bucket_ts,
       sum(sum_cpu) AS sum_cpu, max(peak_cpu) AS peak_cpu,
       sum(sum_ram_total) AS sum_ram_total, max(peak_ram_total) AS peak_ram_total,
       sum(sum_ram_free) AS sum_ram_free, max(peak_ram_free) AS peak_ram_free,
       sum(sum_disk_total) AS sum_disk_total, max(peak_disk_total) AS peak_disk_total,
       sum(sum_disk_free) AS sum_disk_free, max(peak_disk_free) AS peak_disk_free,
       CAST(sum(sample_count) AS BIGINT) AS sample_count
FROM (
  SELECT serviceName AS service_id, "timestamp" AS bucket_ts, cpu AS sum_cpu, peakCpu AS peak_cpu,
         ramTotal AS sum_ram_total, peakRamTotal AS peak_ram_total, ramFree AS sum_ram_free, peakRamFree AS peak_ram_free,
         diskTotal AS sum_disk_total, peakDiskTotal AS peak_disk_total, diskFree AS sum_disk_free,
         peakDiskFree AS peak_disk_free, "count" AS sample_count
  FROM minute_view
  UNION ALL
  SELECT service_id, ts - (((ts % 60) + 60) % 60),
         sum(cpu), greatest(coalesce(max(cpu), 0), 0),
         sum(ram_total), greatest(coalesce(max(ram_total), 0), 0),
         sum(ram_free), greatest(coalesce(max(ram_free), 0), 0),
         sum(disk_total), greatest(coalesce(max(disk_total), 0), 0),
         sum(disk_free), greatest(coalesce(max(disk_free), 0), 0),
         count(*)
  FROM samples
  GROUP BY 1, 2
) AS stacked
GROUP BY service_id, bucket_ts
