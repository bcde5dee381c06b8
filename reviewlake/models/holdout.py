"""Time-based train/test split shared by all predictive models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reviewlake.operators.cleaning import with_date_added_ts
from reviewlake.scratch import materialize

TRAINING_END = datetime(2024, 1, 1, tzinfo=UTC)


def split_by_date(
    reviews: DataFrame, training_end: datetime = TRAINING_END
) -> tuple[DataFrame, DataFrame]:
    """Split reviews into a training set dated before ``training_end`` and a test set of the rest, including undated rows.

    Both replace ``date_added`` with ``date_added_ts``. The data is materialized once because training reads it repeatedly.
    """
    materialized = materialize(with_date_added_ts(reviews).drop("date_added"))
    is_training = col("date_added_ts") < lit(training_end)
    return materialized.filter(is_training), materialized.filter(
        ~is_training | col("date_added_ts").isNull()
    )
