-- Per service and UTC hour of the minute view: distinct minutes with samples, and samples.
SELECT serviceName AS service_id, "timestamp" - ((("timestamp" % 3600) + 3600) % 3600) AS hour_ts,
       CAST(count(DISTINCT "timestamp") AS INTEGER) AS minutes,
       CAST(sum("count") AS BIGINT) AS samples
FROM minute_view
GROUP BY 1, 2
