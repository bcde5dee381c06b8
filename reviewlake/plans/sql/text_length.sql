SELECT review_id, CAST(length(review_text) AS INTEGER) AS text_length FROM reviews
