SELECT book_id, avg(rating) AS avg_rating_per_book, count(*) AS num_reviews_per_book
FROM ${reported_reviews}
GROUP BY book_id
