-- Whether a text is null, empty or all spaces.
coalesce(trim($value, ' '), '') = ''
