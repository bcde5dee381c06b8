SELECT word, CAST(sum(uses) AS BIGINT) AS occurrences, count(*) AS review_count, avg(rating) AS avg_rating
FROM (
  SELECT review_id, rating, word, count(*) AS uses
  FROM (SELECT review_id, rating, unnest(string_split(review_text, ' ')) AS word FROM ${build_features})
  WHERE word <> ''
  GROUP BY ALL
)
GROUP BY word
