SELECT r.book_id, r.* EXCLUDE (book_id), b.title, b.language_code AS language
FROM ${clean_reviews} r JOIN books b ON b.book_id = r.book_id
