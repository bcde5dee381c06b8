SELECT dataset, field_name, json_type, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       min(file_name) AS first_file
FROM (
  SELECT dataset, file_name, member.key AS field_name,
         CASE
           WHEN member.type = 'VARCHAR' THEN 'string'
           WHEN member.type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(member.type)
           ELSE 'number'
         END AS json_type
  FROM ${export_lines} lines, json_each(lines.object) member
  QUALIFY row_number() OVER (PARTITION BY dataset, line_id, member.key ORDER BY member.id DESC) = 1
)
GROUP BY dataset, field_name, json_type
