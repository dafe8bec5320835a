-- Archive lines as typed samples at full precision (service id = second hyphen token).
SELECT CAST(split_part(json_extract_string(line, '$.serviceName'), '-', 2) AS INTEGER) AS service_id,
       CAST(json_extract(line, '$.Timestamp') AS BIGINT) AS ts,
       CAST(json_extract(line, '$.CPU') AS DOUBLE) AS cpu,
       CAST(json_extract(line, '$.RAM.Total') AS DOUBLE) AS ram_total,
       CAST(json_extract(line, '$.RAM.Free') AS DOUBLE) AS ram_free,
       CAST(json_extract(line, '$.Disk.Total') AS DOUBLE) AS disk_total,
       CAST(json_extract(line, '$.Disk.Free') AS DOUBLE) AS disk_free
FROM archive_lines
