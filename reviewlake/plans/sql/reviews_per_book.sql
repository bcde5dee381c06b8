SELECT book_id, count(*) AS num_reviews_per_book FROM ${clean_reviews} GROUP BY book_id
