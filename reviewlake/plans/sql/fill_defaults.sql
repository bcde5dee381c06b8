SELECT * REPLACE (coalesce(language, 'Unknown') AS language, coalesce(n_votes, 0) AS n_votes) FROM ${conform_types}
