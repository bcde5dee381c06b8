SELECT review_id, ${blank(user_id)} AS blank_user, ${blank(review_text)} AS blank_text FROM reviews
