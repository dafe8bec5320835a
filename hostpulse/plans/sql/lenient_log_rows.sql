-- Non-empty log lines as typed rows; a missing or invalid field is NULL.
WITH f AS (SELECT string_split(line, ',') AS p FROM log_lines WHERE length(line) > 0)
SELECT CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN try_cast(p[1] AS INTEGER) END AS service_id,
       CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN try_cast(p[2] AS BIGINT) END AS ts,
       CASE WHEN regexp_full_match(p[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(p[3] AS DOUBLE) END AS cpu,
       CASE WHEN regexp_full_match(p[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(p[4] AS DOUBLE) END AS ram_total,
       CASE WHEN regexp_full_match(p[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(p[5] AS DOUBLE) END AS ram_free,
       CASE WHEN regexp_full_match(p[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(p[6] AS DOUBLE) END AS disk_total,
       CASE WHEN regexp_full_match(p[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(p[7] AS DOUBLE) END AS disk_free
FROM f
