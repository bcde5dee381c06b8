SELECT review_id, ${words_in(review_text)} AS review_length FROM reviews
