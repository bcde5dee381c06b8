-- The clean reviews with the instant at which each was added, null if undated.
SELECT *, ${instant_of(date_added)} AS added FROM ${clean_reviews}
