SELECT book_id, ${title_case_of(title)} AS title FROM books
