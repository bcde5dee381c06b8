-- The feature rows for the curated table that the enclosing statement defines.
SELECT *, ${words_in(review_text)} AS review_length,
       avg(rating) OVER (PARTITION BY book_id) AS avg_rating_per_book,
       count(*) OVER (PARTITION BY book_id) AS num_reviews_per_book
FROM (
  SELECT book_id, review_id, trim(c.title, ' ') AS title, author_id, trim(c.name, ' ') AS name, user_id, rating,
         trim(lower(c.review_text), ' ') AS review_text, language, ${integer_of(c.n_votes)} AS n_votes, date_added
  FROM curated c
  WHERE rating IS NOT NULL AND c.review_text IS NOT NULL AND book_id IS NOT NULL AND author_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY review_id ORDER BY c.title NULLS LAST, author_id, c.name NULLS LAST, language NULLS LAST
  ) = 1
)
WHERE length(review_text) >= 10
