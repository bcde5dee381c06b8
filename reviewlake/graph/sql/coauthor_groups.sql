WITH RECURSIVE pairs AS (
  SELECT DISTINCT author_id, unnest(listed) AS colleague
  FROM (SELECT unnest(books.authors) AS author_id, books.authors AS listed FROM books)
), links AS (
  SELECT * FROM pairs WHERE author_id IS NOT NULL AND colleague IS NOT NULL
), reachable (author_id, other) AS (
  SELECT author_id, colleague FROM links
  UNION
  SELECT reachable.author_id, colleague FROM reachable JOIN links ON links.author_id = reachable.other
)
SELECT author_id, group_id, group_size, coauthor_count
FROM (SELECT author_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY author_id)
JOIN (SELECT author_id, count(*) - 1 AS coauthor_count FROM links GROUP BY author_id) USING (author_id)
