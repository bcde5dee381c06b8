SELECT * FROM ${curate_reviews}
WHERE NOT (${blank(review_id)} OR ${blank(book_id)} OR ${blank(author_id)} OR ${blank(user_id)}) AND rating BETWEEN 1 AND 5
