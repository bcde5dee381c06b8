SELECT review_id, book_id, user_id, rating, review_text, n_votes, date_added, change_id AS last_change_id
FROM ${review_events}
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1 AND NOT deleted
