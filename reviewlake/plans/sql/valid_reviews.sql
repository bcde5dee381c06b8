-- The tidied reviews that pass validation, repeats included.
SELECT * FROM ${tidy_reviews}
WHERE review_id IS NOT NULL AND book_id IS NOT NULL AND user_id IS NOT NULL
  AND rating BETWEEN 1 AND 5 AND length(review_text) >= 10
