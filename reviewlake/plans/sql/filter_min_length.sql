SELECT * FROM ${tidy_reviews} WHERE length(review_text) >= 10
