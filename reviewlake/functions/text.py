"""Text expressions. Only U+0020 counts as a space; tabs, line breaks and non-breaking spaces are treated as content."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    initcap,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

from reviewlake.functions import ColumnOrName, as_column

_DIGEST_LENGTH = 64
_MAX_BYTES_PER_CODE_POINT = 4


def trim_text(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces."""
    return trim(text)


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return trim(lower(text))


def text_length(text: ColumnOrName) -> Column:
    """Return the length in code points, not bytes."""
    return length(text)


def has_min_length(text: ColumnOrName, min_length: int) -> Column:
    """Check for at least ``min_length`` code points, skipping the count when the byte length already guarantees it."""
    return (octet_length(text) >= min_length * _MAX_BYTES_PER_CODE_POINT) | (
        text_length(text) >= min_length
    )


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces. Never returns null."""
    return coalesce(trim(text), lit("")) == ""


def tokenize(text: ColumnOrName) -> Column:
    """Split on each space, keeping empty tokens."""
    return split(text, " ")


def bare_words(text: ColumnOrName) -> Column:
    """Extract sequences of letters in any script, dropping digits, punctuation and markup tags."""
    text = as_column(text)
    plain_text = when(
        text.contains("<"), regexp_replace(text, "</?[a-zA-Z][^<>]*+>", " ")
    ).otherwise(text)
    return regexp_extract_all(plain_text, lit(r"[\p{L}\p{M}]+"), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the tokens that ``tokenize`` would return, computed as spaces plus one to avoid building the array."""
    return octet_length(text) - octet_length(replace(text, lit(" "), lit(""))) + 1


def standardize_case(text: ColumnOrName) -> Column:
    """Trim the text and capitalize each word: ``' the SEA-wall'`` becomes ``'The Sea-wall'``.

    The faster ``initcap`` is used only for ASCII, because it maps digraphs and ligatures to title case, not uppercase.
    """
    text = trim_text(text)

    def capitalize_word(word: Column) -> Column:
        """Capitalize a word. The whole word is lowercased because a final sigma depends on the preceding letter."""
        first_char = substring(word, 1, 1)
        return concat(
            upper(first_char), substr(lower(word), length(lower(first_char)) + 1)
        )

    words = transform(tokenize(text), capitalize_word)
    return when(octet_length(text) == text_length(text), initcap(text)).otherwise(
        array_join(words, " ")
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Return a compact key for equality comparisons, to avoid shuffling the full text.

    Long strings are replaced by their SHA-256 digest. Strings shorter than a digest are returned unchanged.
    """
    text = as_column(text)
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))
