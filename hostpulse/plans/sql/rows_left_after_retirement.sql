-- Samples per arrival batch, and how many the recent log and the speed deltas keep
-- once a batch view covers the first half of all batches.
WITH bounds AS (SELECT (min(ingest_batch) + max(ingest_batch)) // 2 AS covered FROM samples)
SELECT ingest_batch, count(*) AS master_rows,
       sum(CASE WHEN ingest_batch > covered THEN 1 ELSE 0 END)::BIGINT AS recent_rows,
       sum(CASE WHEN ingest_batch > covered THEN 1 ELSE 0 END)::BIGINT AS speed_rows
FROM samples, bounds
GROUP BY ingest_batch
