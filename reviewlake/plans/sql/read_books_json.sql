SELECT book_id, title, language_code, CAST(n AS INTEGER) AS author_position, authors[n] AS author_id, roles[n] AS role
FROM (
  SELECT *, unnest(CASE WHEN len(authors) > 0 THEN range(1, len(authors) + 1) ELSE [NULL] END) AS n
  FROM ${exported_books}
)
