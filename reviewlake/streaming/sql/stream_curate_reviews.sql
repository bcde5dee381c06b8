SELECT c.change_id, c.review_id, c.book_id, b.title, a.author_id, a.name, c.user_id, c.rating, c.review_text,
       b.language_code AS language, c.n_votes, c.date_added
FROM ${tidy_changes} c
JOIN books b ON b.book_id = c.book_id
JOIN ${bridge_from_key} links ON links.book_id = c.book_id
LEFT JOIN authors a ON a.author_id = links.author_id
WHERE change_type = 'create' AND is_valid
