SELECT object ->> 'author_id' AS author_id, object ->> 'name' AS name,
       CASE WHEN NOT is_loaded THEN raw_line END AS malformed_line
FROM ${export_lines}
WHERE dataset = 'authors' AND NOT is_blank
