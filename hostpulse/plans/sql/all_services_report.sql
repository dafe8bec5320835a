-- Every service's weighted averages and floored peaks over the whole minute view.
SELECT serviceName AS service_id,
       sum(cpu) / sum("count") AS avg_cpu, greatest(coalesce(max(peakCpu), 0), 0) AS peak_cpu,
       sum(ramTotal) / sum("count") AS avg_ram_total, greatest(coalesce(max(peakRamTotal), 0), 0) AS peak_ram_total,
       sum(ramFree) / sum("count") AS avg_ram_free, greatest(coalesce(max(peakRamFree), 0), 0) AS peak_ram_free,
       sum(diskTotal) / sum("count") AS avg_disk_total, greatest(coalesce(max(peakDiskTotal), 0), 0) AS peak_disk_total,
       sum(diskFree) / sum("count") AS avg_disk_free, greatest(coalesce(max(peakDiskFree), 0), 0) AS peak_disk_free,
       CAST(sum("count") AS BIGINT) AS sample_count
FROM minute_view
GROUP BY serviceName
ORDER BY service_id
