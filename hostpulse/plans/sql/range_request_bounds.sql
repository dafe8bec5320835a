-- Stored report requests with epoch bounds and an error flag ('format' or 'order').
WITH cleaned AS (
  SELECT request_id,
         regexp_replace(start_text, '^\s+|\s+$', '', 'g') AS s,
         regexp_replace(end_text, '^\s+|\s+$', '', 'g') AS e
  FROM report_requests
), parts AS (
  SELECT request_id,
         regexp_extract(s, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2})$', ['d', 'm', 'y', 'hh', 'mi']) AS sp,
         regexp_extract(e, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2})$', ['d', 'm', 'y', 'hh', 'mi']) AS ep
  FROM cleaned
), stamps AS (
  SELECT request_id,
         CAST(epoch(try_cast(printf('%s-%02d-%02d %02d:%02d:00', sp.y, try_cast(sp.m AS INT), try_cast(sp.d AS INT),
                                    try_cast(sp.hh AS INT), try_cast(sp.mi AS INT)) AS TIMESTAMP)) AS BIGINT) AS start_ts,
         CAST(epoch(try_cast(printf('%s-%02d-%02d %02d:%02d:00', ep.y, try_cast(ep.m AS INT), try_cast(ep.d AS INT),
                                    try_cast(ep.hh AS INT), try_cast(ep.mi AS INT)) AS TIMESTAMP)) AS BIGINT) AS end_ts
  FROM parts
)
SELECT request_id, start_ts, end_ts,
       CASE WHEN start_ts IS NULL OR end_ts IS NULL THEN 'format'
            WHEN end_ts < start_ts THEN 'order' END AS error
FROM stamps
