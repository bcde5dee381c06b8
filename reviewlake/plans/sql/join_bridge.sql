SELECT book_id, review_id, user_id, rating, author_id FROM ${clean_reviews} JOIN ${bridge_from_key} USING (book_id)
