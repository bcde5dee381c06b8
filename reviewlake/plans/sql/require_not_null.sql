SELECT * FROM reviews WHERE review_id IS NOT NULL AND book_id IS NOT NULL AND user_id IS NOT NULL
