"""Row filters, projections and type casts. None of these trigger a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reviewlake.functions import ColumnOrName, all_of, as_column
from reviewlake.functions.numbers import to_int
from reviewlake.functions.text import has_min_length, is_blank

# A valid review has a rating of one to five stars and at least ten characters of text.
MIN_RATING = 1
MAX_RATING = 5
MIN_TEXT_LENGTH = 10


def require_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null. Empty strings are kept."""
    return df.filter(all_of(col(name).isNotNull() for name in columns))


def filter_range(
    df: DataFrame,
    column: str,
    lower_bound: int = MIN_RATING,
    upper_bound: int = MAX_RATING,
) -> DataFrame:
    """Keep rows where the numeric ``column`` is between ``lower_bound`` and ``upper_bound``, inclusive."""
    return df.filter(col(column).between(lower_bound, upper_bound))


def filter_min_length(
    df: DataFrame, column: str, min_length: int = MIN_TEXT_LENGTH
) -> DataFrame:
    """Keep rows where ``column`` has at least ``min_length`` code points."""
    return df.filter(has_min_length(column, min_length))


def drop_invalid_records(
    df: DataFrame, keys: Iterable[str], rating_column: str = "rating"
) -> DataFrame:
    """Drop rows with a null or blank key or an out-of-range rating."""
    return filter_range(
        df.filter(all_of(~is_blank(key) for key in keys)), rating_column
    )


def project(df: DataFrame, mapping: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select, order and rename columns; ``mapping`` maps each output name to its source column or expression."""
    return df.select(
        [as_column(source).alias(name) for name, source in mapping.items()]
    )


def conform_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given SQL types. Values that cannot be cast become null."""
    actual_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                to_int(name)
                if target_type == "int"
                else col(name).try_cast(target_type)
            )
            for name, target_type in types.items()
            if actual_types.get(name) != target_type
        }
    )


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, str | int | float | bool]
) -> DataFrame:
    """Fill nulls in the named columns with their defaults. Empty strings are unchanged."""
    return df.fillna(dict(defaults))


def preview(
    df: DataFrame, num_rows: int = 10, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``, or arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def union_with_label(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union tables with the same columns, prepending ``label_column`` with the name of each row's source table."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(label_column), "*") for name, df in tables.items()),
    )
