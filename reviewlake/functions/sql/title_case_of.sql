-- A text trimmed, with each word capitalized.
array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim($value, ' '), ' ')], ' ')
