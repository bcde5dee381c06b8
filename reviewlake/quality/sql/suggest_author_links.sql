-- levenshtein counts bytes here, so it only narrows the pairs down; the edit itself is checked by code point.
WITH wanted AS (
  SELECT book_id, regexp_replace(trim(lower(author_name), ' '), ' +', ' ', 'g') AS a
  FROM books ANTI JOIN authors ON name = author_name
  WHERE book_id IS NOT NULL
), known AS (
  SELECT author_id, regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS b FROM authors WHERE author_id IS NOT NULL
), close AS MATERIALIZED (
  SELECT * FROM wanted JOIN known ON abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4 WHERE a <> '' AND b <> ''
)
SELECT book_id, author_id, min(CAST(a <> b AS INTEGER)) AS edit_distance, count(*) OVER (PARTITION BY book_id) AS candidates
FROM (SELECT *, unnest(range(length(a) + 1)) AS same FROM close)
WHERE left(a, same) = left(b, same)
  AND (substr(a, same + 2) IN (substr(b, same + 1), substr(b, same + 2)) OR substr(a, same + 1) = substr(b, same + 2))
GROUP BY book_id, author_id
