SELECT book_id, unnest(books.authors) AS author_id FROM books
