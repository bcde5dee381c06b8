SELECT user_id, count(*) AS review_count, count(DISTINCT book_id) AS book_count, avg(rating) AS avg_rating,
       avg(book_rating) AS avg_book_rating, avg(${words_in(review_text)}) AS avg_words,
       CAST(coalesce(sum(${integer_of(n_votes)}), 0) AS BIGINT) AS total_votes,
       min(added) AS first_added, max(added) AS last_added
FROM (SELECT *, avg(rating) OVER (PARTITION BY book_id) AS book_rating FROM ${timed_reviews})
WHERE NOT ${blank(user_id)}
GROUP BY user_id
