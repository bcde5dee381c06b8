WITH reviews AS (SELECT * FROM ${read_reviews_json} WHERE malformed_line IS NULL),
     books AS ${exported_books},
     authors AS (SELECT * FROM ${read_json} WHERE malformed_line IS NULL),
     curated AS ${curate_reviews_from_lists}
SELECT total_rows AS raw_reviews, empty_text AS raw_empty_text,
       (SELECT count(*) FROM ${clean_reviews}) AS silver_reviews,
       (SELECT count(*) FROM books) AS silver_books,
       (SELECT count(*) FROM authors) AS silver_authors,
       (SELECT count(*) FROM ${bridge_from_array}) AS bridge_rows,
       (SELECT count(*) FROM curated) AS curated_rows,
       (SELECT count(*) FROM curated) AS published_rows,
       (SELECT count(*) FROM ${features_of_curated}) AS feature_rows
FROM ${profile_reviews}
