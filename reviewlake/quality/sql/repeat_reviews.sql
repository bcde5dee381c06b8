SELECT user_id, book_id, count(*) AS review_count,
       first(review_id ORDER BY added NULLS FIRST, review_id) AS first_review_id,
       last(review_id ORDER BY added NULLS FIRST, review_id) AS last_review_id,
       last(rating ORDER BY added NULLS FIRST, review_id) - first(rating ORDER BY added NULLS FIRST, review_id) AS rating_change
FROM ${timed_reviews}
WHERE NOT ${blank(user_id)}
GROUP BY user_id, book_id
HAVING count(*) > 1
