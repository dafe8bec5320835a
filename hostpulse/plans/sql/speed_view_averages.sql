-- Per-row averages of the stored speed view; NULL for a NULL sum or a zero count.
SELECT serviceName AS service_id, "timestamp" AS bucket_ts,
       CASE WHEN "count" <> 0 THEN CPU / "count" END AS avg_cpu, CAST(NULL AS DOUBLE) AS peak_cpu,
       CASE WHEN "count" <> 0 THEN RamTotal / "count" END AS avg_ram_total, peakRamTotal AS peak_ram_total,
       CASE WHEN "count" <> 0 THEN RamFree / "count" END AS avg_ram_free, peakRamFree AS peak_ram_free,
       CASE WHEN "count" <> 0 THEN DiskTotal / "count" END AS avg_disk_total, peakDiskTotal AS peak_disk_total,
       CASE WHEN "count" <> 0 THEN DiskFree / "count" END AS avg_disk_free, peakDiskFree AS peak_disk_free,
       "count" AS sample_count
FROM second_view
