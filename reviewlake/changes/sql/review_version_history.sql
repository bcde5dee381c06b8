WITH altering AS (
  SELECT *
  FROM (
    SELECT *, CASE WHEN NOT deleted THEN (book_id, user_id, rating, review_text, n_votes, date_added) END AS content
    FROM ${review_events}
  )
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY review_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT review_id, book_id, user_id, rating, review_text, n_votes, date_added,
       CAST(count(content) OVER in_order AS INTEGER) AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to
FROM altering
WINDOW in_order AS (PARTITION BY review_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY NOT deleted
