-- What every layer holds of each book once review_changes is applied.
WITH merged AS MATERIALIZED ${upsert_reviews},
     curated AS MATERIALIZED (
       WITH reviews AS (SELECT * REPLACE (CAST(rating AS VARCHAR) AS rating) FROM merged) SELECT * FROM ${curate_reviews}
     )
SELECT book_id, silver.stored AS silver_reviews, coalesce(gold.stored, 0) AS curated_rows,
       coalesce(gold.stored, 0) AS published_rows, coalesce(features.stored, 0) AS feature_rows,
       silver.mean AS silver_avg_rating, gold.mean AS published_avg_rating, features.mean AS avg_rating_per_book
FROM (SELECT book_id, count(*) AS stored, avg(rating) AS mean FROM merged GROUP BY book_id) silver
LEFT JOIN (SELECT book_id, count(*) AS stored, avg(rating) AS mean FROM curated GROUP BY book_id) gold USING (book_id)
LEFT JOIN (
  SELECT book_id, count(*) AS stored, avg(rating) AS mean FROM ${features_of_curated} GROUP BY book_id
) features USING (book_id)
