SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY n_votes DESC, review_id) AS INTEGER) AS place,
       review_id, rating, review_text, n_votes, n_votes / sum(n_votes) OVER (PARTITION BY book_id) AS vote_share
FROM (SELECT * REPLACE (${integer_of(n_votes)} AS n_votes) FROM ${clean_reviews})
WHERE n_votes >= 1
QUALIFY place <= 3
