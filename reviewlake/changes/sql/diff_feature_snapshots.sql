WITH compared AS (
  SELECT review_id, was.book_id AS old_book, now.book_id AS new_book,
         concat_ws(
           ',',
           CASE WHEN was.book_id IS DISTINCT FROM now.book_id THEN 'book_id' END,
           CASE WHEN was.title IS DISTINCT FROM now.title THEN 'title' END,
           CASE WHEN was.author_id IS DISTINCT FROM now.author_id THEN 'author_id' END,
           CASE WHEN was.name IS DISTINCT FROM now.name THEN 'name' END,
           CASE WHEN was.user_id IS DISTINCT FROM now.user_id THEN 'user_id' END,
           CASE WHEN was.rating IS DISTINCT FROM now.rating THEN 'rating' END,
           CASE WHEN was.review_text IS DISTINCT FROM now.review_text THEN 'review_text' END,
           CASE WHEN was.language IS DISTINCT FROM now.language THEN 'language' END,
           CASE WHEN was.n_votes IS DISTINCT FROM now.n_votes THEN 'n_votes' END,
           CASE WHEN was.date_added IS DISTINCT FROM now.date_added THEN 'date_added' END,
           CASE WHEN was.review_length IS DISTINCT FROM now.review_length THEN 'review_length' END,
           CASE WHEN was.avg_rating_per_book IS DISTINCT FROM now.avg_rating_per_book THEN 'avg_rating_per_book' END,
           CASE WHEN was.num_reviews_per_book IS DISTINCT FROM now.num_reviews_per_book THEN 'num_reviews_per_book' END
         ) AS differing
  FROM ${build_features} was FULL JOIN ${refresh_features} now USING (review_id)
)
SELECT review_id, coalesce(new_book, old_book) AS book_id,
       CASE
         WHEN old_book IS NULL THEN 'added'
         WHEN new_book IS NULL THEN 'removed'
         WHEN list_has_all(['avg_rating_per_book', 'num_reviews_per_book'], string_split(differing, ',')) THEN 'book_metrics'
         ELSE 'edited'
       END AS difference,
       CASE WHEN difference NOT IN ('added', 'removed') THEN differing END AS changed_columns
FROM compared
WHERE differing <> ''
