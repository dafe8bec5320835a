-- First two samples in a total order over every column.
SELECT service_id, ts, cpu, ram_total, ram_free, disk_total, disk_free, ingest_batch
FROM samples
ORDER BY ts, service_id, cpu, ram_total, ram_free, disk_total, disk_free, ingest_batch
LIMIT 2
