-- Stored speed view in the common view shape (no CPU peak).
SELECT serviceName AS service_id, "timestamp" AS bucket_ts, CPU AS sum_cpu, CAST(NULL AS DOUBLE) AS peak_cpu,
       RamTotal AS sum_ram_total, peakRamTotal AS peak_ram_total, RamFree AS sum_ram_free, peakRamFree AS peak_ram_free,
       DiskTotal AS sum_disk_total, peakDiskTotal AS peak_disk_total, DiskFree AS sum_disk_free, peakDiskFree AS peak_disk_free,
       "count" AS sample_count
FROM second_view
