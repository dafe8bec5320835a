-- Stored minute view in the common view shape.
SELECT serviceName AS service_id, "timestamp" AS bucket_ts, cpu AS sum_cpu, peakCpu AS peak_cpu,
       ramTotal AS sum_ram_total, peakRamTotal AS peak_ram_total, ramFree AS sum_ram_free, peakRamFree AS peak_ram_free,
       diskTotal AS sum_disk_total, peakDiskTotal AS peak_disk_total, diskFree AS sum_disk_free, peakDiskFree AS peak_disk_free,
       CAST("count" AS BIGINT) AS sample_count
FROM minute_view
