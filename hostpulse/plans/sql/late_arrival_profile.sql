-- Delay of samples in arrival batches of 300 seconds, counted from 2026-03-02 00:00 UTC.
SELECT service_id, ingest_batch, count(*) AS sample_count,
       count(*) FILTER (delay > 1) AS late_count, max(delay) AS max_delay
FROM (SELECT *, ingest_batch - CAST(floor((ts - 1772409600) / 300.0) AS BIGINT) AS delay FROM samples)
GROUP BY service_id, ingest_batch
