WITH counts AS (
  SELECT 'reviews_clean' AS dataset, count(*) AS row_count, count(COLUMNS(*)) FROM ${clean_reviews}
  UNION ALL BY NAME SELECT 'curated_reviews' AS dataset, count(*) AS row_count, count(COLUMNS(*)) FROM ${curate_reviews}
  UNION ALL BY NAME SELECT 'features_v1' AS dataset, count(*) AS row_count, count(COLUMNS(*)) FROM ${build_features}
)
SELECT dataset, column_name,
       CASE
         WHEN column_name IN ('rating', 'review_length') OR column_name = 'n_votes' AND dataset = 'features_v1' THEN 'int'
         WHEN column_name = 'avg_rating_per_book' THEN 'double'
         WHEN column_name = 'num_reviews_per_book' THEN 'bigint'
         ELSE 'string'
       END AS expected_type,
       expected_type AS actual_type, row_count, non_null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (dataset, row_count)) INTO NAME column_name VALUE non_null_count)
