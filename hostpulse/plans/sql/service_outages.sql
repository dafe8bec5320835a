-- Watched minutes without a row, grouped into unbroken runs per service.
WITH seen AS (SELECT DISTINCT serviceName AS service_id, timestamp - timestamp % 60 AS minute FROM minute_view),
last AS (SELECT max(minute) AS minute FROM seen),
watched AS (
  SELECT s.service_id, unnest(range(min(s.minute), (SELECT minute FROM last) + 60, 60)) AS minute
  FROM seen s GROUP BY s.service_id
),
missing AS (
  SELECT service_id, minute, minute - 60 * row_number() OVER (PARTITION BY service_id ORDER BY minute) AS run
  FROM watched ANTI JOIN seen USING (service_id, minute)
)
SELECT service_id, min(minute) AS start_ts,
  CASE WHEN max(minute) < (SELECT minute FROM last) THEN max(minute) + 60 END AS end_ts,
  count(*) AS minutes
FROM missing GROUP BY service_id, run
