SELECT * FROM ${curate_reviews}
