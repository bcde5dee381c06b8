WITH pairs AS (
  SELECT *, count(*) OVER (PARTITION BY book_id) AS readers
  FROM (SELECT DISTINCT user_id, book_id FROM ${clean_reviews} WHERE NOT ${blank(user_id)})
), shared AS (
  SELECT a.book_id, b.book_id AS other_book_id, count(*) AS shared_readers,
         count(*) / (a.readers + b.readers - count(*)) AS similarity
  FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.book_id <> b.book_id
  GROUP BY a.book_id, b.book_id, a.readers, b.readers
  HAVING count(*) >= 2
)
SELECT book_id,
       CAST(row_number() OVER (
         PARTITION BY book_id ORDER BY similarity DESC, shared_readers DESC, other_book_id
       ) AS INTEGER) AS place,
       other_book_id, shared_readers, similarity
FROM shared
QUALIFY place <= 10
