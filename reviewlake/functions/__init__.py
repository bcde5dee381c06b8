"""Column expressions that use only built-in Spark functions and do not depend on the session configuration."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. A ``Column`` is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def get_hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns except those containing maps, which Spark cannot hash. Names may contain dots and backticks."""
    return [
        col(f"`{name.replace('`', '``')}`")
        for name, data_type in df.dtypes
        if "map<" not in data_type
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so that predicate pushdown cannot re-evaluate it."""
    return explode(array(value))
