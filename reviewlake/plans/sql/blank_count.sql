SELECT count(*) FILTER (${blank(review_text)}) AS blank_review_text FROM reviews
