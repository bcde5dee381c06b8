-- The curated rows for the links that the enclosing statement defines.
SELECT r.review_id, r.book_id, b.title, a.author_id, a.name, r.user_id, r.rating, r.review_text,
       b.language_code AS language, r.n_votes, r.date_added
FROM ${clean_reviews} r
JOIN books b ON b.book_id = r.book_id
JOIN links ON links.book_id = r.book_id
LEFT JOIN authors a ON a.author_id = links.author_id
