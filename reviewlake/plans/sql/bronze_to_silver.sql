SELECT dataset, file_name, count(*) AS total_lines, count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (NOT is_blank AND NOT is_loaded) AS malformed_lines, count(*) FILTER (is_loaded) AS loaded_rows
FROM ${export_lines}
GROUP BY dataset, file_name
