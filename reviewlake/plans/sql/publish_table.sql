SELECT language, count(*) AS row_count, count(DISTINCT review_id) AS review_count,
       count(DISTINCT book_id) AS book_count, count(*) - count(author_id) AS rows_without_author
FROM ${curate_reviews}
GROUP BY language
