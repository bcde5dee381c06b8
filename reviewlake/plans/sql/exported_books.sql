-- The silver books of the raw export, with the ids and roles of their author lists.
SELECT object ->> 'book_id' AS book_id, object ->> 'title' AS title, object ->> 'language_code' AS language_code,
       [entry ->> 'author_id' FOR entry IN json_extract(object, '$.authors[*]')] AS authors,
       [entry ->> 'role' FOR entry IN json_extract(object, '$.authors[*]')] AS roles
FROM ${export_lines}
WHERE dataset = 'books' AND is_loaded
