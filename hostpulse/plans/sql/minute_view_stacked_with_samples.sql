-- Stored minute view stacked with the minute rollup of the samples, duplicates kept.
SELECT serviceName AS service_id, "timestamp" AS bucket_ts, cpu AS sum_cpu, peakCpu AS peak_cpu,
       ramTotal AS sum_ram_total, peakRamTotal AS peak_ram_total, ramFree AS sum_ram_free, peakRamFree AS peak_ram_free,
       diskTotal AS sum_disk_total, peakDiskTotal AS peak_disk_total, diskFree AS sum_disk_free, peakDiskFree AS peak_disk_free,
       CAST("count" AS BIGINT) AS sample_count
FROM minute_view
UNION ALL
SELECT service_id,
       ts - (((ts % 60) + 60) % 60),
       sum(cpu), greatest(coalesce(max(cpu), 0), 0),
       sum(ram_total), greatest(coalesce(max(ram_total), 0), 0),
       sum(ram_free), greatest(coalesce(max(ram_free), 0), 0),
       sum(disk_total), greatest(coalesce(max(disk_total), 0), 0),
       sum(disk_free), greatest(coalesce(max(disk_free), 0), 0),
       CAST(count(*) AS BIGINT)
FROM samples
GROUP BY 1, 2
