SELECT column_name, raw_value, count(*) AS row_count, count(*) / (SELECT count(*) FROM reviews) AS row_share
FROM (
  SELECT 'rating' AS column_name, rating AS raw_value FROM reviews WHERE ${integer_of(rating)} IS NULL
  UNION ALL SELECT 'n_votes', n_votes FROM reviews WHERE ${integer_of(n_votes)} IS NULL
  UNION ALL SELECT 'date_added', date_added FROM reviews WHERE ${instant_of(date_added)} IS NULL
)
WHERE raw_value IS NOT NULL
GROUP BY column_name, raw_value
