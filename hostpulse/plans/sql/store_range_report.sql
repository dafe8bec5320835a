-- Services 1-4 from the samples over 02/03/2026 04:00 (1772424000) .. 06:00 (1772431200), once
-- for the middle and once for the newest arrival batch.
WITH covered AS (
  SELECT (min(ingest_batch) + max(ingest_batch)) // 2 AS covered_batch FROM samples
  UNION SELECT max(ingest_batch) FROM samples
)
SELECT covered_batch, service_id,
       avg(cpu) AS avg_cpu, greatest(max(cpu), 0) AS peak_cpu,
       avg(ram_total) AS avg_ram_total, greatest(max(ram_total), 0) AS peak_ram_total,
       avg(ram_free) AS avg_ram_free, greatest(max(ram_free), 0) AS peak_ram_free,
       avg(disk_total) AS avg_disk_total, greatest(max(disk_total), 0) AS peak_disk_total,
       avg(disk_free) AS avg_disk_free, greatest(max(disk_free), 0) AS peak_disk_free,
       count(*) AS sample_count
FROM samples, covered
WHERE ts - ts % 60 BETWEEN 1772424000 AND 1772431200 AND service_id IN (1, 2, 3, 4)
GROUP BY covered_batch, service_id
