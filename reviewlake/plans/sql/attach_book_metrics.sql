SELECT book_id, review_id, user_id, rating, avg(rating) OVER book AS avg_rating_per_book,
       count(*) OVER book AS num_reviews_per_book
FROM ${clean_reviews}
WINDOW book AS (PARTITION BY book_id)
