-- Log lines the strict reader rejects: fewer than seven fields or a field of the wrong form.
WITH f AS (SELECT line_id, ingest_batch, line, string_split(line, ',') AS p FROM log_lines)
SELECT line_id, ingest_batch, line
FROM f
WHERE NOT coalesce(
        len(p) >= 7
        AND regexp_full_match(p[1], '[+-]?[0-9]+') AND try_cast(p[1] AS INTEGER) IS NOT NULL
        AND regexp_full_match(p[2], '[+-]?[0-9]+') AND try_cast(p[2] AS BIGINT) IS NOT NULL
        AND regexp_full_match(p[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND regexp_full_match(p[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND regexp_full_match(p[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND regexp_full_match(p[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND regexp_full_match(p[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
        false)
