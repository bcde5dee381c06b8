SELECT * EXCLUDE (broken_rule), coalesce(broken_rule, 'duplicate') AS reason
FROM ${checked_reviews}
QUALIFY broken_rule IS NOT NULL OR row_number() OVER (
  PARTITION BY review_id, broken_rule
  ORDER BY book_id, user_id, ${integer_of(rating)}, trim(review_text, ' '), n_votes NULLS LAST, date_added NULLS LAST,
           rating, review_text
) > 1
