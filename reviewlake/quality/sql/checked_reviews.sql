-- Every raw review with the first validation rule that it breaks, if any.
SELECT *,
       CASE
         WHEN review_id IS NULL OR book_id IS NULL OR user_id IS NULL THEN 'null_id'
         WHEN rating IS NULL THEN 'null_rating'
         WHEN ${integer_of(rating)} IS NULL THEN 'unreadable_rating'
         WHEN ${integer_of(rating)} NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
         WHEN review_text IS NULL THEN 'null_text'
         WHEN length(trim(review_text, ' ')) < 10 THEN 'short_text'
       END AS broken_rule
FROM reviews
