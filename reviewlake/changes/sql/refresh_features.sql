WITH merged AS MATERIALIZED (SELECT * REPLACE (CAST(rating AS VARCHAR) AS rating) FROM ${upsert_reviews})
SELECT * FROM (WITH reviews AS (SELECT * FROM merged) SELECT * FROM ${build_features})
