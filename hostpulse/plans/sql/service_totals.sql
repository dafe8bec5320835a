-- Totals of every service over the whole minute view; peaks floored at 0.
SELECT serviceName AS service_id,
       sum(cpu) AS sum_cpu, greatest(coalesce(max(peakCpu), 0), 0) AS peak_cpu,
       sum(ramTotal) AS sum_ram_total, greatest(coalesce(max(peakRamTotal), 0), 0) AS peak_ram_total,
       sum(ramFree) AS sum_ram_free, greatest(coalesce(max(peakRamFree), 0), 0) AS peak_ram_free,
       sum(diskTotal) AS sum_disk_total, greatest(coalesce(max(peakDiskTotal), 0), 0) AS peak_disk_total,
       sum(diskFree) AS sum_disk_free, greatest(coalesce(max(peakDiskFree), 0), 0) AS peak_disk_free,
       CAST(sum("count") AS BIGINT) AS sample_count
FROM minute_view
GROUP BY serviceName
