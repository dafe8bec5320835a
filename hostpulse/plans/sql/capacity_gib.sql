-- Host byte readings in GiB.
SELECT service_id, ts,
       ram_total_bytes / 1073741824.0 AS ram_total, ram_free_bytes / 1073741824.0 AS ram_free,
       disk_total_bytes / 1073741824.0 AS disk_total, disk_free_bytes / 1073741824.0 AS disk_free
FROM host_counters
