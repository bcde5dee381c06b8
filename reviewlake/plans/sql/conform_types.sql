SELECT * REPLACE (${integer_of(n_votes)} AS n_votes) FROM ${curate_reviews}
