SELECT links.book_id, a.author_id, a.name FROM ${bridge_from_key} links LEFT JOIN authors a ON a.author_id = links.author_id
