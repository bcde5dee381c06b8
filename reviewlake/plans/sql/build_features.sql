WITH curated AS ${curate_reviews}
SELECT * FROM ${features_of_curated}
