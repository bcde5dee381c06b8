WITH reviews AS (SELECT * FROM ${read_reviews_json} WHERE malformed_line IS NULL),
     books AS ${exported_books},
     authors AS (SELECT * FROM ${read_json} WHERE malformed_line IS NULL),
     curated AS ${curate_reviews_from_lists}
SELECT author_id, curated_rows, review_count, coalesce(feature_rows, 0) AS feature_rows, avg_words
FROM (SELECT author_id, count(*) AS curated_rows, count(DISTINCT review_id) AS review_count FROM curated GROUP BY ALL)
LEFT JOIN (
  SELECT author_id, count(*) AS feature_rows, avg(review_length) AS avg_words FROM ${features_of_curated} GROUP BY ALL
) USING (author_id)
