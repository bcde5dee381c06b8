SELECT rating, count(*) AS review_count, min(words) AS min_words, max(words) AS max_words, avg(words) AS avg_words,
       CAST(sum(words) AS BIGINT) AS total_words
FROM ${reported_reviews}
GROUP BY ROLLUP (rating)
