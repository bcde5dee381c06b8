SELECT * FROM ${tidy_reviews} WHERE rating BETWEEN 1 AND 5
