SELECT DISTINCT author_id, review_month, count(*) OVER this_month AS review_count, avg(rating) OVER this_month AS avg_rating,
       avg(rating) OVER last_year AS avg_rating_12m, count(*) OVER so_far AS reviews_to_date,
       avg(rating) OVER so_far AS avg_rating_to_date
FROM (
  SELECT DISTINCT review_id, author_id, rating, CAST(date_trunc('month', date_added_ts) AS DATE) AS review_month
  FROM ${prepare_reporting}
  WHERE date_added_ts IS NOT NULL
)
WINDOW this_month AS (PARTITION BY author_id, review_month),
       last_year AS (PARTITION BY author_id ORDER BY review_month RANGE INTERVAL 11 MONTH PRECEDING),
       so_far AS (PARTITION BY author_id ORDER BY review_month)
