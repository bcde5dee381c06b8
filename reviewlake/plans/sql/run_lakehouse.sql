WITH reviews AS (SELECT * FROM ${read_reviews_json} WHERE malformed_line IS NULL),
     books AS ${exported_books},
     authors AS (SELECT * FROM ${read_json} WHERE malformed_line IS NULL),
     curated AS ${curate_reviews_from_lists}
SELECT * FROM ${features_of_curated}
