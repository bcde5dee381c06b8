-- Each change once, tidied like a review, with its time in UTC and whether it holds a valid review.
SELECT *, coalesce(
         review_id IS NOT NULL AND book_id IS NOT NULL AND user_id IS NOT NULL
         AND rating BETWEEN 1 AND 5 AND length(review_text) >= 10, false
       ) AS is_valid
FROM (
  SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(changed_at)) AS changed_at, ${integer_of(rating)} AS rating, trim(review_text, ' ') AS review_text
  )
  FROM review_changes
)
