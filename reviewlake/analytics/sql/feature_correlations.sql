WITH names (n, feature) AS (
  VALUES (1, 'rating'), (2, 'n_votes'), (3, 'review_length'), (4, 'avg_rating_per_book'), (5, 'num_reviews_per_book')
), points AS (
  SELECT [rating, n_votes, review_length, avg_rating_per_book, num_reviews_per_book] AS x FROM ${build_features}
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(x) AS pair_count,
       CASE WHEN count(DISTINCT x[a.n]) > 1 AND count(DISTINCT x[b.n]) > 1 THEN corr(x[a.n], x[b.n]) END AS correlation
FROM names a JOIN names b ON a.n < b.n LEFT JOIN points ON x[a.n] + x[b.n] IS NOT NULL
GROUP BY a.feature, b.feature
