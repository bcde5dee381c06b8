WITH words AS (
  SELECT book_id, min(words) AS min_words, max(words) AS max_words, avg(words) AS avg_words,
         CAST(sum(words) AS BIGINT) AS total_words
  FROM ${reported_reviews}
  GROUP BY book_id
)
SELECT r.*, avg_rating_per_book, num_reviews_per_book, avg_rating_per_author, min_words, max_words, avg_words, total_words
FROM ${prepare_reporting} r
JOIN ${book_metrics} b ON b.book_id = r.book_id
JOIN ${avg_rating_per_author} a ON a.author_id = r.author_id
JOIN words ON words.book_id = r.book_id
