SELECT * FROM ${clean_reviews} ORDER BY review_id LIMIT 10
