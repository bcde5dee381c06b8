SELECT DISTINCT book_id, review_day, count(*) OVER same_day AS day_reviews, count(*) OVER before AS prior_reviews,
       avg(rating) OVER same_day AS day_avg_rating, avg(rating) OVER before AS prior_avg_rating
FROM (SELECT *, CAST(added AS DATE) AS review_day FROM ${timed_reviews} WHERE added IS NOT NULL)
WINDOW same_day AS (PARTITION BY book_id, review_day),
       before AS (PARTITION BY book_id ORDER BY review_day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY day_reviews >= 10 AND 28 * day_reviews >= 5 * prior_reviews
