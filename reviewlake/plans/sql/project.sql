SELECT book_id, title, language_code AS language FROM books
