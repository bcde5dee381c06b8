SELECT language, len(lengths) AS review_count, lengths[(50 * review_count + 99) // 100] AS p50_words,
       lengths[(90 * review_count + 99) // 100] AS p90_words, lengths[(99 * review_count + 99) // 100] AS p99_words
FROM (
  SELECT coalesce(language, 'Unknown') AS language, list(review_length ORDER BY review_length) AS lengths
  FROM ${build_features}
  GROUP BY 1
)
