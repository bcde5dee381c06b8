SELECT review_id, rating, n_votes, ${integer_of(rating)} AS rating_int, ${integer_of(n_votes)} AS n_votes_int FROM reviews
