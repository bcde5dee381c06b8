SELECT rating, count(*) AS row_count FROM ${curate_reviews} GROUP BY rating
