-- Each review's starting row, if it has one, and its usable changes.
SELECT *, CAST(NULL AS TIMESTAMP) AS changed_at, CAST(NULL AS BIGINT) AS change_id, false AS deleted FROM ${clean_reviews}
UNION ALL
SELECT review_id, book_id, user_id, rating, review_text, n_votes, date_added, changed_at, change_id, change_type = 'delete'
FROM ${tidy_changes}
WHERE CASE WHEN change_type = 'delete' THEN review_id IS NOT NULL ELSE is_valid END
