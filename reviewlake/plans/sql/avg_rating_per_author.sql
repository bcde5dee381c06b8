SELECT author_id, min(name) AS name, avg(rating) AS avg_rating_per_author, count(*) AS num_reviews,
       count(DISTINCT book_id) AS num_books
FROM (SELECT review_id, author_id, book_id, rating, min(name) AS name FROM ${prepare_reporting} GROUP BY ALL)
GROUP BY author_id
