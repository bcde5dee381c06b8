SELECT review_id, book_id, title, author_id, name, user_id, rating, review_text, language, n_votes, date_added
FROM ${build_features}
