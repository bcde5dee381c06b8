SELECT book_id, author_id FROM books WHERE author_id IS NOT NULL
