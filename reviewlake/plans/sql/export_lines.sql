-- Every line of the three exports, with its object if it has one, and whether it is blank or loaded into silver.
SELECT *,
       regexp_full_match(raw_line, '[ \t]*') AS is_blank,
       object IS NOT NULL AND (dataset <> 'books' OR CASE coalesce(json_type(object, '$.authors'), 'NULL')
         WHEN 'NULL' THEN true
         WHEN 'ARRAY' THEN list_has_all(['OBJECT', 'NULL'], json_type(object, '$.authors[*]'))
         ELSE false
       END) AS is_loaded
FROM (
  SELECT dataset, line_id, file_name, raw_line, ${object_of(raw_line)} AS object
  FROM (
    SELECT 'reviews' AS dataset, * FROM bronze_reviews
    UNION ALL SELECT 'books', * FROM bronze_books
    UNION ALL SELECT 'authors', * FROM bronze_authors
  )
)
