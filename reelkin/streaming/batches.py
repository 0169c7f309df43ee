"""Helpers for writing streaming micro-batches to running tables.

These jobs accept arbitrarily late data, so no watermark can bound their state. State is therefore
kept in tables in the output directory, rather than in the executors' state stores.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.storage.output import Output
from reelkin.storage.running import RunningTable
from reelkin.storage.scratch import materialize, temporary_tables


def filter_new_rows(df: DataFrame, history: RunningTable) -> DataFrame:
    """Return the rows of a deduplicated batch not in ``history``, using null-safe equality.

    Only the buckets affected by the batch are read. They are semi-joined to the batch first, which
    avoids shuffling them when the batch is small.
    """
    df = materialize(df)
    row_struct = F.struct(*df.columns).alias("row")
    df, history_df = df.select(row_struct), history.parts(touching=df).select(
        row_struct
    )
    return df.join(history_df.join(df, "row", "semi"), "row", "anti").select("row.*")


def process_available_batches(
    stream: DataFrame,
    output: Output,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` on each micro-batch of the data that arrived since the last run."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(output.spark):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_with_cleanup).trigger(
        availableNow=True
    )
    checkpoint_path = f"{output.folder}/checkpoints/{name}"
    writer.option("checkpointLocation", checkpoint_path).start().awaitTermination()
