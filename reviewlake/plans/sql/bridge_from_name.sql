SELECT DISTINCT b.book_id, a.author_id FROM books b JOIN authors a ON a.name = b.author_name
