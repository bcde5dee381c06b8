-- The number of pieces between single spaces.
CAST(len(string_split($value, ' ')) AS INTEGER)
