-- All per-batch speed deltas of the samples compacted into one per-second view.
SELECT service_id, bucket_ts,
       sum(sum_cpu) AS sum_cpu, max(peak_cpu) AS peak_cpu,
       sum(sum_ram_total) AS sum_ram_total, max(peak_ram_total) AS peak_ram_total,
       sum(sum_ram_free) AS sum_ram_free, max(peak_ram_free) AS peak_ram_free,
       sum(sum_disk_total) AS sum_disk_total, max(peak_disk_total) AS peak_disk_total,
       sum(sum_disk_free) AS sum_disk_free, max(peak_disk_free) AS peak_disk_free,
       CAST(sum(sample_count) AS BIGINT) AS sample_count
FROM (
  SELECT service_id, ts AS bucket_ts, ingest_batch,
         sum(cpu) AS sum_cpu, max(cpu) AS peak_cpu,
         sum(ram_total) AS sum_ram_total, max(ram_total) AS peak_ram_total,
         sum(ram_free) AS sum_ram_free, max(ram_free) AS peak_ram_free,
         sum(disk_total) AS sum_disk_total, max(disk_total) AS peak_disk_total,
         sum(disk_free) AS sum_disk_free, max(disk_free) AS peak_disk_free,
         count(service_id) AS sample_count
  FROM samples
  GROUP BY service_id, ts, ingest_batch
) AS deltas
GROUP BY service_id, bucket_ts
