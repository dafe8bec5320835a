-- Minute rollup of the samples in the batch layout (32-bit count).
SELECT service_id AS serviceName,
       ts - (((ts % 60) + 60) % 60) AS "timestamp",
       sum(cpu) AS cpu, greatest(coalesce(max(cpu), 0), 0) AS peakCpu,
       sum(ram_total) AS ramTotal, greatest(coalesce(max(ram_total), 0), 0) AS peakRamTotal,
       sum(ram_free) AS ramFree, greatest(coalesce(max(ram_free), 0), 0) AS peakRamFree,
       sum(disk_total) AS diskTotal, greatest(coalesce(max(disk_total), 0), 0) AS peakDiskTotal,
       sum(disk_free) AS diskFree, greatest(coalesce(max(disk_free), 0), 0) AS peakDiskFree,
       CAST(count(*) AS INTEGER) AS "count"
FROM samples
GROUP BY 1, 2
