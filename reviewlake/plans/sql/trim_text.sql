SELECT review_id, trim(review_text, ' ') AS review_text FROM reviews
