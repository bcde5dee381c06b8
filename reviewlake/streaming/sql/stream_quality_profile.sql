SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start, count(*) AS total_rows,
       count(*) - count(review_id) AS null_review_id, count(*) - count(book_id) AS null_book_id,
       count(*) - count(user_id) AS null_user_id, count(*) - count(rating) AS null_rating,
       count(*) FILTER (${blank(review_text)}) AS empty_text,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS late_rows
FROM review_changes
WHERE change_type <> 'delete'
GROUP BY hour_start
