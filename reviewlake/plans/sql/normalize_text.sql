SELECT review_id, trim(lower(review_text), ' ') AS review_text FROM reviews
