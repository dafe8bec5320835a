-- Per archive line: the name when it is JSON text, and the integer second hyphen token of it.
WITH named AS (
  SELECT line_id,
         CASE WHEN json_valid(line) THEN
              CASE WHEN json_type(line) = 'OBJECT' AND json_type(line, '$.serviceName') = 'VARCHAR'
                   THEN json_extract_string(line, '$.serviceName') END
         END AS service_name
  FROM archive_lines
)
SELECT line_id, service_name,
       CASE WHEN regexp_full_match(split_part(service_name, '-', 2), '[+-]?[0-9]+')
            THEN try_cast(split_part(service_name, '-', 2) AS INTEGER) END AS service_id
FROM named
