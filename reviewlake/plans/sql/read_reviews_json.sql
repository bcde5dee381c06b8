SELECT object ->> 'review_id' AS review_id, object ->> 'book_id' AS book_id, object ->> 'user_id' AS user_id,
       object ->> 'rating' AS rating, object ->> 'review_text' AS review_text, object ->> 'n_votes' AS n_votes,
       object ->> 'date_added' AS date_added, CASE WHEN NOT is_loaded THEN raw_line END AS malformed_line
FROM ${export_lines}
WHERE dataset = 'reviews' AND NOT is_blank
