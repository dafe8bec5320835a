WITH loads AS (
  SELECT serviceName AS service_id, timestamp AS bucket_ts, cpu / count AS load, timestamp // 3600 % 168 AS hour_of_week
  FROM minute_view WHERE count > 0
),
usual AS (
  SELECT *, median(load) OVER w AS usual_cpu, count(*) OVER w AS baseline_minutes
  FROM loads WINDOW w AS (PARTITION BY service_id, hour_of_week)
),
spreads AS (
  SELECT *, median(abs(load - usual_cpu)) OVER (PARTITION BY service_id, hour_of_week) AS spread FROM usual
)
SELECT service_id, bucket_ts, load AS avg_cpu, usual_cpu, spread, baseline_minutes
FROM spreads WHERE spread > 0 AND abs(load - usual_cpu) > 6 * spread
