SELECT book_id, count(*) FILTER (rating = 1) AS stars_1, count(*) FILTER (rating = 2) AS stars_2,
       count(*) FILTER (rating = 3) AS stars_3, count(*) FILTER (rating = 4) AS stars_4,
       count(*) FILTER (rating = 5) AS stars_5, count(*) AS review_count, median(rating) AS median_rating,
       stddev_samp(rating) AS rating_stddev
FROM ${clean_reviews}
GROUP BY book_id
