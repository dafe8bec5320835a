-- CPU share between consecutive host readings, stamped with the earlier reading.
WITH ordered AS (
  SELECT service_id, ts, system_ticks, total_ticks,
         lead(system_ticks) OVER w AS sys1, lead(total_ticks) OVER w AS tot1, lead(ts) OVER w AS ts1
  FROM host_counters
  WINDOW w AS (PARTITION BY service_id ORDER BY ts, system_ticks NULLS LAST, total_ticks NULLS LAST,
               ram_total_bytes NULLS LAST, ram_free_bytes NULLS LAST, disk_total_bytes NULLS LAST,
               disk_free_bytes NULLS LAST)
), shares AS (
  SELECT service_id, ts,
         CASE WHEN system_ticks IS NULL OR total_ticks IS NULL OR sys1 IS NULL OR tot1 IS NULL THEN -1.0
              WHEN tot1 <> total_ticks THEN CAST(sys1 - system_ticks AS DOUBLE) / CAST(tot1 - total_ticks AS DOUBLE)
         END AS cpu
  FROM ordered
  WHERE ts1 IS NOT NULL
)
SELECT service_id, ts, cpu FROM shares WHERE cpu IS NOT NULL
