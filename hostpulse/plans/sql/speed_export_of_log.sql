-- Lenient per-second rollup of the log lines merged into the stored speed view, in the speed layout.
WITH f AS (SELECT string_split(line, ',') AS p FROM log_lines WHERE length(line) > 0),
rows AS (
  SELECT CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN try_cast(p[1] AS INTEGER) END AS service_id,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN try_cast(p[2] AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(p[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(p[3] AS DOUBLE) END AS cpu,
         CASE WHEN regexp_full_match(p[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(p[4] AS DOUBLE) END AS ram_total,
         CASE WHEN regexp_full_match(p[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(p[5] AS DOUBLE) END AS ram_free,
         CASE WHEN regexp_full_match(p[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(p[6] AS DOUBLE) END AS disk_total,
         CASE WHEN regexp_full_match(p[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(p[7] AS DOUBLE) END AS disk_free
  FROM f
), stacked AS (
  SELECT ts, service_id, sum(ram_total) AS rt, sum(cpu) AS c, sum(ram_free) AS rf, sum(disk_total) AS dt,
         sum(disk_free) AS df, count(service_id) AS n,
         max(ram_total) AS prt, max(ram_free) AS prf, max(disk_total) AS pdt, max(disk_free) AS pdf
  FROM rows GROUP BY ts, service_id
  UNION ALL
  SELECT "timestamp", serviceName, RamTotal, CPU, RamFree, DiskTotal, DiskFree, "count",
         peakRamTotal, peakRamFree, peakDiskTotal, peakDiskFree
  FROM second_view
)
SELECT ts AS "timestamp", service_id AS serviceName,
       sum(rt) AS RamTotal, sum(c) AS CPU, sum(rf) AS RamFree, sum(dt) AS DiskTotal, sum(df) AS DiskFree,
       CAST(sum(n) AS BIGINT) AS "count",
       max(prt) AS peakRamTotal, max(prf) AS peakRamFree, max(pdt) AS peakDiskTotal, max(pdf) AS peakDiskFree
FROM stacked
GROUP BY ts, service_id
