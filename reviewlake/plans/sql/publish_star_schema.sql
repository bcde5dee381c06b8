SELECT DISTINCT review_id, author_id, book_id, user_id, rating, review_text, n_votes, date_added_ts,
       first_value(title) OVER least_first AS title, first_value(language) OVER least_first AS language,
       min(name) OVER (PARTITION BY author_id) AS name,
       1 / count(DISTINCT author_id) OVER (PARTITION BY book_id) AS weight
FROM ${prepare_reporting}
WINDOW least_first AS (PARTITION BY book_id ORDER BY title NULLS LAST, language NULLS LAST)
