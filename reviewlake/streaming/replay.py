"""Replay archived rows through a stream to backfill its tables or test restarts."""

from pyspark.sql import DataFrame

from reviewlake.sizing import estimate_partitions
from reviewlake.sources.filesystem import FileSystem, join
from reviewlake.sources.folders import write_gold
from reviewlake.streaming.base import Stream


def replay(
    stream: Stream, deliveries_df: DataFrame, fmt: str = "parquet", *partition_cols: str
) -> DataFrame:
    """Feed the rows to the stream's input directory one ``delivery`` at a time, and return the stream's result.

    The stream is started and stopped for each delivery, like a scheduled job. An interrupted replay resumes
    with the deliveries that are still staged.
    """
    staging_dir = stream.path("waiting")
    input_dir = stream.path("inbox")
    fs = FileSystem(stream.spark, stream.root)
    num_partitions = estimate_partitions(deliveries_df)
    if fs.exists(input_dir):
        stream.catch_up(input_dir, partitions=num_partitions)
    else:
        write_gold(deliveries_df, staging_dir, fmt, ["delivery", *partition_cols])
    delivery_ids = [
        int(name.partition("=")[2])
        for name in fs.names_in(staging_dir)
        if name.startswith("delivery=")
    ]
    for delivery_id in sorted(delivery_ids):
        fs.move(
            join(staging_dir, f"delivery={delivery_id}"),
            join(input_dir, str(delivery_id)),
        )
        stream.catch_up(input_dir, partitions=num_partitions)
    return stream.result()
