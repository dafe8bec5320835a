-- Archive lines that are not one JSON object with a name holding an integer second
-- hyphen token, an integer Timestamp, a numeric CPU and RAM and Disk objects of numeric Total and Free.
SELECT line_id, line
FROM archive_lines
WHERE NOT coalesce(CASE WHEN json_valid(line) THEN
        json_type(line) = 'OBJECT'
        AND json_type(line, '$.serviceName') = 'VARCHAR'
        AND regexp_full_match(split_part(json_extract_string(line, '$.serviceName'), '-', 2), '[+-]?[0-9]+')
        AND try_cast(split_part(json_extract_string(line, '$.serviceName'), '-', 2) AS INTEGER) IS NOT NULL
        AND json_type(line, '$.Timestamp') IN ('UBIGINT', 'BIGINT')
        AND json_type(line, '$.CPU') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        AND json_type(line, '$.RAM') = 'OBJECT'
        AND json_type(line, '$.RAM.Total') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        AND json_type(line, '$.RAM.Free') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        AND json_type(line, '$.Disk') = 'OBJECT'
        AND json_type(line, '$.Disk.Total') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        AND json_type(line, '$.Disk.Free') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        END, false)
