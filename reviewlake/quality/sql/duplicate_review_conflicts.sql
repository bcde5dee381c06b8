SELECT review_id, count(*) AS copies,
       count(DISTINCT (book_id, user_id, rating, review_text, n_votes, date_added)) AS versions,
       count(*) - count(broken_rule) AS valid_copies,
       concat_ws(
         ',',
         CASE WHEN count(DISTINCT [book_id]) > 1 THEN 'book_id' END,
         CASE WHEN count(DISTINCT [user_id]) > 1 THEN 'user_id' END,
         CASE WHEN count(DISTINCT [rating]) > 1 THEN 'rating' END,
         CASE WHEN count(DISTINCT [review_text]) > 1 THEN 'review_text' END,
         CASE WHEN count(DISTINCT [n_votes]) > 1 THEN 'n_votes' END,
         CASE WHEN count(DISTINCT [date_added]) > 1 THEN 'date_added' END
       ) AS differing_columns
FROM ${checked_reviews}
WHERE review_id IS NOT NULL
GROUP BY review_id
HAVING count(*) > 1
