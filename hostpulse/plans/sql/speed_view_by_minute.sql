-- Stored speed view moved to minute starts and regrouped; peaks stay unfloored.
SELECT serviceName AS service_id, "timestamp" - ((("timestamp" % 60) + 60) % 60) AS bucket_ts,
       sum(CPU) AS sum_cpu, CAST(NULL AS DOUBLE) AS peak_cpu,
       sum(RamTotal) AS sum_ram_total, max(peakRamTotal) AS peak_ram_total,
       sum(RamFree) AS sum_ram_free, max(peakRamFree) AS peak_ram_free,
       sum(DiskTotal) AS sum_disk_total, max(peakDiskTotal) AS peak_disk_total,
       sum(DiskFree) AS sum_disk_free, max(peakDiskFree) AS peak_disk_free,
       CAST(sum("count") AS BIGINT) AS sample_count
FROM second_view
GROUP BY 1, 2
