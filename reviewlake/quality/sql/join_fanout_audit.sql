WITH links AS (
  SELECT book_id, count(*) AS link_count,
         count(DISTINCT author_id) FILTER (author_id IN (SELECT author_id FROM authors)) AS known_authors
  FROM ${bridge_from_array}
  GROUP BY book_id
)
SELECT book_id, review_count, book_rows, coalesce(link_count, 0) AS link_count, coalesce(known_authors, 0) AS known_authors,
       coalesce(built_rows, 0) // review_count AS rows_per_review, coalesce(built_rows, 0) AS curated_rows
FROM (SELECT book_id, count(*) AS review_count FROM ${clean_reviews} GROUP BY book_id)
JOIN (SELECT book_id, count(*) AS book_rows FROM books GROUP BY book_id) USING (book_id)
LEFT JOIN links USING (book_id)
LEFT JOIN (SELECT book_id, count(*) AS built_rows FROM ${curate_reviews_from_lists} GROUP BY book_id) USING (book_id)
