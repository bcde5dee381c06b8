WITH reviews AS ${read_reviews_json}
SELECT * FROM ${clean_reviews}
