-- Services 1-4 from the samples' minute rollup over 02/03/2026 01:00 (1772413200) .. 03:00 (1772420400).
WITH minutes AS (
  SELECT service_id, ts - (((ts % 60) + 60) % 60) AS bucket_ts,
         sum(cpu) AS s_cpu, greatest(coalesce(max(cpu), 0), 0) AS p_cpu,
         sum(ram_total) AS s_rt, greatest(coalesce(max(ram_total), 0), 0) AS p_rt,
         sum(ram_free) AS s_rf, greatest(coalesce(max(ram_free), 0), 0) AS p_rf,
         sum(disk_total) AS s_dt, greatest(coalesce(max(disk_total), 0), 0) AS p_dt,
         sum(disk_free) AS s_df, greatest(coalesce(max(disk_free), 0), 0) AS p_df,
         count(*) AS n
  FROM samples GROUP BY 1, 2
)
SELECT service_id,
       sum(s_cpu) / sum(n) AS avg_cpu, greatest(max(p_cpu), 0) AS peak_cpu,
       sum(s_rt) / sum(n) AS avg_ram_total, greatest(max(p_rt), 0) AS peak_ram_total,
       sum(s_rf) / sum(n) AS avg_ram_free, greatest(max(p_rf), 0) AS peak_ram_free,
       sum(s_dt) / sum(n) AS avg_disk_total, greatest(max(p_dt), 0) AS peak_disk_total,
       sum(s_df) / sum(n) AS avg_disk_free, greatest(max(p_df), 0) AS peak_disk_free,
       CAST(sum(n) AS BIGINT) AS sample_count
FROM minutes
WHERE bucket_ts BETWEEN 1772413200 AND 1772420400 AND service_id IN (1, 2, 3, 4)
GROUP BY service_id
ORDER BY service_id
