-- Per-second rollup of the samples in the speed layout (no CPU peak).
SELECT ts AS "timestamp", service_id AS serviceName,
       sum(ram_total) AS RamTotal, sum(cpu) AS CPU, sum(ram_free) AS RamFree,
       sum(disk_total) AS DiskTotal, sum(disk_free) AS DiskFree,
       CAST(count(service_id) AS BIGINT) AS "count",
       max(ram_total) AS peakRamTotal, max(ram_free) AS peakRamFree,
       max(disk_total) AS peakDiskTotal, max(disk_free) AS peakDiskFree
FROM samples
GROUP BY ts, service_id
