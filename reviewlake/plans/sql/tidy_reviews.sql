-- Every raw review with an integer rating and trimmed text.
SELECT * REPLACE (${integer_of(rating)} AS rating, trim(review_text, ' ') AS review_text) FROM reviews
