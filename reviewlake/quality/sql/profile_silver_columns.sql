WITH columns AS (
  SELECT 'reviews' AS table_name,
         unnest(['review_id', 'book_id', 'user_id', 'rating', 'review_text', 'n_votes', 'date_added']) AS column_name
  UNION ALL SELECT 'books', unnest(['book_id', 'title', 'language_code', 'author_id', 'author_name'])
  UNION ALL SELECT 'authors', unnest(['author_id', 'name'])
), cells AS (
  SELECT 'reviews' AS table_name, column_name, cell
  FROM reviews UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (review_id, book_id, user_id, rating, review_text, n_votes, date_added)
  )
  UNION ALL
  SELECT 'books', column_name, cell
  FROM books UNPIVOT INCLUDE NULLS (cell FOR column_name IN (book_id, title, language_code, author_id, author_name))
  UNION ALL
  SELECT 'authors', column_name, cell FROM authors UNPIVOT INCLUDE NULLS (cell FOR column_name IN (author_id, name))
)
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(cell) AS null_count,
       row_count - count(*) FILTER (NOT ${blank(cell)}) AS blank_count, count(DISTINCT cell) AS distinct_count,
       CAST(min(length(cell)) AS INTEGER) AS min_length, CAST(max(length(cell)) AS INTEGER) AS max_length
FROM columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
