-- Services down in every single minute, then stretches of equal numbers.
WITH seen AS (SELECT DISTINCT serviceName AS service_id, timestamp - timestamp % 60 AS minute FROM minute_view),
minutes AS (SELECT unnest(range(min(minute), max(minute) + 60, 60)) AS minute FROM seen),
since AS (SELECT service_id, min(minute) AS first FROM seen GROUP BY service_id),
started AS (SELECT m.minute, count(s.first) AS n FROM minutes m LEFT JOIN since s ON s.first <= m.minute GROUP BY m.minute),
up AS (SELECT minute, count(*) AS n FROM seen GROUP BY minute),
down AS (SELECT s.minute, s.n - coalesce(u.n, 0) AS n FROM started s LEFT JOIN up u USING (minute)),
runs AS (
  SELECT minute, n, row_number() OVER (ORDER BY minute) - row_number() OVER (PARTITION BY n ORDER BY minute) AS run FROM down
)
SELECT min(minute) AS start_ts, max(minute) + 60 AS end_ts, n::BIGINT AS services_down FROM runs GROUP BY n, run
