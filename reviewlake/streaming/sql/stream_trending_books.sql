SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, book_id) AS INTEGER) AS place,
       book_id, count(*) AS new_reviews, avg(rating) AS avg_rating
FROM (
  SELECT book_id, rating, time_bucket(INTERVAL 6 HOUR, changed_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
  FROM ${tidy_changes}
  WHERE change_type = 'create' AND is_valid
)
GROUP BY window_start, book_id
QUALIFY place <= 10
