SELECT book_id, count(*) AS num_reviews_per_book, avg(rating) AS avg_rating_per_book
FROM ${upsert_reviews}
GROUP BY book_id
