SELECT language, review_year, rating, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count,
       count(DISTINCT book_id) AS book_count, avg(review_length) AS avg_words,
       CAST(coalesce(sum(n_votes), 0) AS BIGINT) AS total_votes
FROM (
  SELECT * REPLACE (coalesce(language, 'Unknown') AS language),
         CAST(coalesce(year(${instant_of(date_added)}), 0) AS INTEGER) AS review_year
  FROM ${build_features}
)
GROUP BY CUBE (language, review_year, rating)
HAVING count(*) > 0
