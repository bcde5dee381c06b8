SELECT language,
       CAST(row_number() OVER (
         PARTITION BY language ORDER BY avg_rating_per_book DESC, num_reviews_per_book DESC, book_id
       ) AS INTEGER) AS place,
       book_id, title, avg_rating_per_book, num_reviews_per_book
FROM (
  SELECT DISTINCT coalesce(language, 'Unknown') AS language, book_id, title, avg_rating_per_book, num_reviews_per_book
  FROM ${build_features}
)
WHERE num_reviews_per_book >= 5
QUALIFY place <= 10
