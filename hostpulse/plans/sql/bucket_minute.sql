-- Every sample tagged with its minute start (floor towards negative infinity).
SELECT service_id, ts, cpu, ram_total, ram_free, disk_total, disk_free, ingest_batch,
       ts - (((ts % 60) + 60) % 60) AS bucket_ts
FROM samples
