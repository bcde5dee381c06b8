WITH checked AS (SELECT coalesce(broken_rule, 'none') AS rule FROM ${checked_reviews}),
clean AS ${clean_reviews},
stages (stage_no, stage, rows_left) AS (
  SELECT 1, 'raw', count(*) FROM checked
  UNION ALL SELECT 2, 'ids_present', count(*) FROM checked WHERE rule <> 'null_id'
  UNION ALL SELECT 3, 'rating_valid', count(*) FROM checked WHERE rule IN ('null_text', 'short_text', 'none')
  UNION ALL SELECT 4, 'text_long_enough', count(*) FROM checked WHERE rule = 'none'
  UNION ALL SELECT 5, 'deduplicated', count(*) FROM clean
  UNION ALL SELECT 6, 'book_found', count(*) FROM clean WHERE book_id IN (SELECT book_id FROM books)
  UNION ALL SELECT 7, 'link_found', count(*) FROM clean WHERE book_id IN (SELECT book_id FROM ${bridge_from_key})
  UNION ALL SELECT 8, 'author_found', count(*) FROM clean
            WHERE book_id IN (SELECT book_id FROM books JOIN authors USING (author_id))
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS rows_lost FROM stages
