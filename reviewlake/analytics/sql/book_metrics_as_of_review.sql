SELECT review_id, book_id, added AS date_added_ts,
       CASE WHEN added IS NOT NULL THEN count(*) OVER earlier END AS prior_reviews,
       CASE WHEN added IS NOT NULL THEN avg(rating) OVER earlier END AS prior_avg_rating,
       CASE WHEN added IS NOT NULL THEN count(*) OVER recent END AS prior_30d_reviews
FROM ${timed_reviews}
WINDOW earlier AS (PARTITION BY book_id ORDER BY added NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       recent AS (PARTITION BY book_id ORDER BY added NULLS LAST RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 SECOND PRECEDING)
