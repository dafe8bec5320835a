-- Services 1-4 from the speed view alone over seconds 01/03/2026 23:45 (1772408700) .. 02/03/2026 00:15 (1772410500).
SELECT serviceName AS service_id,
       sum(CPU) / sum("count") AS avg_cpu, CAST(0 AS DOUBLE) AS peak_cpu,
       sum(RamTotal) / sum("count") AS avg_ram_total, greatest(coalesce(max(peakRamTotal), 0), 0) AS peak_ram_total,
       sum(RamFree) / sum("count") AS avg_ram_free, greatest(coalesce(max(peakRamFree), 0), 0) AS peak_ram_free,
       sum(DiskTotal) / sum("count") AS avg_disk_total, greatest(coalesce(max(peakDiskTotal), 0), 0) AS peak_disk_total,
       sum(DiskFree) / sum("count") AS avg_disk_free, greatest(coalesce(max(peakDiskFree), 0), 0) AS peak_disk_free,
       CAST(sum("count") AS BIGINT) AS sample_count
FROM second_view
WHERE "timestamp" BETWEEN 1772408700 AND 1772410500 AND serviceName IN (1, 2, 3, 4)
GROUP BY serviceName
ORDER BY service_id
