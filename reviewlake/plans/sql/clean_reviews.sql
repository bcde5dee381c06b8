SELECT review_id, book_id, user_id, rating, review_text, n_votes, date_added
FROM ${valid_reviews}
QUALIFY row_number() OVER (
  PARTITION BY review_id ORDER BY book_id, user_id, rating, review_text, n_votes NULLS LAST, date_added NULLS LAST
) = 1
