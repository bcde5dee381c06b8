SELECT count(*) AS total_rows,
       count(*) - count(review_id) AS null_review_id, count(*) - count(book_id) AS null_book_id,
       count(*) - count(user_id) AS null_user_id, count(*) - count(rating) AS null_rating,
       count(*) FILTER (${blank(review_text)}) AS empty_text
FROM reviews
