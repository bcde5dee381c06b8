WITH listed AS ${bridge_from_array}
SELECT problem, id_value, count(*) AS occurrences
FROM (
  SELECT 'unknown_book' AS problem, book_id AS id_value FROM reviews ANTI JOIN books USING (book_id)
  UNION ALL SELECT 'unknown_author', author_id FROM books ANTI JOIN authors USING (author_id)
  UNION ALL SELECT 'unknown_listed_author', author_id FROM listed ANTI JOIN authors USING (author_id)
  UNION ALL SELECT 'unreviewed_book', book_id FROM books ANTI JOIN reviews USING (book_id)
  UNION ALL SELECT 'uncredited_author', author_id
            FROM authors ANTI JOIN books USING (author_id) ANTI JOIN listed USING (author_id)
)
WHERE id_value IS NOT NULL
GROUP BY problem, id_value
