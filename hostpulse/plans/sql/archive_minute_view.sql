-- Minute rollup of the archive lines.
WITH rows AS (
  SELECT CAST(split_part(json_extract_string(line, '$.serviceName'), '-', 2) AS INTEGER) AS service_id,
         CAST(json_extract(line, '$.Timestamp') AS BIGINT) AS ts,
         CAST(json_extract(line, '$.CPU') AS DOUBLE) AS cpu,
         CAST(json_extract(line, '$.RAM.Total') AS DOUBLE) AS ram_total,
         CAST(json_extract(line, '$.RAM.Free') AS DOUBLE) AS ram_free,
         CAST(json_extract(line, '$.Disk.Total') AS DOUBLE) AS disk_total,
         CAST(json_extract(line, '$.Disk.Free') AS DOUBLE) AS disk_free
  FROM archive_lines
)
SELECT service_id,
       ts - (((ts % 60) + 60) % 60) AS bucket_ts,
       sum(cpu) AS sum_cpu, greatest(coalesce(max(cpu), 0), 0) AS peak_cpu,
       sum(ram_total) AS sum_ram_total, greatest(coalesce(max(ram_total), 0), 0) AS peak_ram_total,
       sum(ram_free) AS sum_ram_free, greatest(coalesce(max(ram_free), 0), 0) AS peak_ram_free,
       sum(disk_total) AS sum_disk_total, greatest(coalesce(max(disk_total), 0), 0) AS peak_disk_total,
       sum(disk_free) AS sum_disk_free, greatest(coalesce(max(disk_free), 0), 0) AS peak_disk_free,
       CAST(count(*) AS BIGINT) AS sample_count
FROM rows
GROUP BY 1, 2
