SELECT book_id, avg(rating) AS avg_rating_per_book FROM ${clean_reviews} GROUP BY book_id
