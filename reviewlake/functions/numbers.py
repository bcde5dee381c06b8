"""Numeric expressions that return null instead of raising an error, whether or not ANSI mode is enabled."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    hll_sketch_agg,
    lit,
    octet_length,
    regexp_extract,
    typeof,
    when,
)

from reviewlake.functions import ColumnOrName, as_column

_INTEGER_PATTERN = r"^\s*+([+-]?[0-9]++)(?:\.[0-9]*+)?\s*+\z"

# 2**14 registers: at most 16 kB per sketch, for a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def to_int(value: ColumnOrName) -> Column:
    """Convert a string or number to a 32-bit integer, truncating any fractional part.

    Strings may have surrounding ASCII whitespace and a sign: ``' +4.7'`` returns 4. Anything else, such as ``'3,5'``,
    ``'.5'`` or a value that overflows 32 bits, returns null.
    """
    value = as_column(value)
    text = value.cast("string")
    # Fast path: nearly all ratings and vote counts are a single digit and can skip the regex.
    is_single_digit = (octet_length(text) == 1) & text.between("0", "9")
    digits = when(is_single_digit, text).when(
        text.rlike(_INTEGER_PATTERN), regexp_extract(text, _INTEGER_PATTERN, 1)
    )
    return when(typeof(value) == "string", digits.try_cast("int")).otherwise(
        value.try_cast("int")
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum an integer column, returning 0 instead of null if there are no values."""
    return coalesce(F.sum(value), lit(0))


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch for approximate distinct counts."""
    return hll_sketch_agg(value, _SKETCH_PRECISION)
