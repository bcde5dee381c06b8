"""Expressions that normalize person names for matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim

from reviewlake.functions import ColumnOrName
from reviewlake.functions.text import normalize_text

# Translation table from Latin letters that decompose into a base letter plus diacritics to their base letters.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def fold_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a name and collapse repeated spaces. Accents are preserved."""
    return regexp_replace(normalize_text(name), " {2,}", " ")


def plain_name(name: ColumnOrName) -> Column:
    """Normalize a name for matching: reorder ``Last, First``, lowercase, and strip accents and punctuation."""
    reordered = regexp_replace(name, r"^([^,]+),([^,]+)\z", "$2 $1")
    unaccented = regexp_replace(
        translate(lower(reordered), _ACCENTED, _UNACCENTED), r"[\u0300-\u036f]", ""
    )
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))


def abbreviated(name: ColumnOrName) -> Column:
    """Shorten the given name to its initial. Expects a name normalized by ``plain_name``."""
    return regexp_replace(name, r"^(.)\S* ", "$1 ")
