SELECT count(*) - count(review_id) AS null_review_id, count(review_id) AS non_null_review_id,
       count(*) - count(book_id) AS null_book_id, count(book_id) AS non_null_book_id,
       count(*) - count(user_id) AS null_user_id, count(user_id) AS non_null_user_id,
       count(*) - count(rating) AS null_rating, count(rating) AS non_null_rating,
       count(*) - count(review_text) AS null_review_text, count(review_text) AS non_null_review_text,
       count(*) - count(n_votes) AS null_n_votes, count(n_votes) AS non_null_n_votes,
       count(*) - count(date_added) AS null_date_added, count(date_added) AS non_null_date_added
FROM reviews
