SELECT * FROM reviews
QUALIFY row_number() OVER (
  PARTITION BY review_id
  ORDER BY book_id NULLS LAST, user_id NULLS LAST, rating NULLS LAST, review_text NULLS LAST, n_votes NULLS LAST,
           date_added NULLS LAST
) = 1
