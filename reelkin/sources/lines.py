"""Read text files as DataFrames of numbered lines, and filter lines by parse status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.joins import BYTES_PER_TASK, lookup_join
from reelkin.operators.layout import estimated_bytes, is_file_scan
from reelkin.operators.ranking import with_running_total
from reelkin.sources import tables
from reelkin.storage.scratch import materialize

# Parsers add a ``status`` column: OK for a valid line, otherwise the reason it was not accepted.
OK = "ok"
LINE_COLUMNS = ("line_no", "file_name", "line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_no``, ``file_name`` and ``line``, replacing invalid UTF-8."""
    return number_lines(_with_file_metadata(spark.read.text(path)))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream text files from a folder as ``file_name``, ``split`` and ``line``."""
    reader = spark.readStream.option("maxFilesPerTrigger", tables.FILES_PER_BATCH)
    return _with_file_metadata(reader.text(path))


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Number freshly read lines from 1 across all files, in file name order.

    Large files are read in splits, so a line's number is its position within its split plus the
    line count of all preceding splits.
    """
    lines = materialize(raw_lines.withColumn("serial", F.monotonically_increasing_id()))
    split_keys = ["file_name", "split"]
    split_stats = lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    offsets = with_running_total(split_stats, F.col("lines"), split_keys).select(
        *split_keys, (F.col("running") - F.col("last")).alias("shift")
    )
    joined = lookup_join(lines, offsets, split_keys)
    return joined.withColumn("line_no", F.col("serial") + F.col("shift")).select(
        *LINE_COLUMNS
    )


def materialize_parsed(parsed: DataFrame) -> DataFrame:
    """Materialize parsed lines for reuse, keeping the raw text only for invalid lines."""
    return materialize(
        parsed.withColumn("line", F.when(F.col("status") != OK, F.col("line")))
    )


def materialize_aggregates(
    parsed: DataFrame, key_col: str, *aggregates: Column
) -> DataFrame:
    """Materialize aggregates of the valid lines by ``key_col``, along with every invalid line.

    This lets one pass over numbered lines serve both ``select_accepted`` and ``select_rejected``.
    """
    line_cols = [name for name in LINE_COLUMNS if name in parsed.columns]
    invalid_line_cols = [
        F.when(F.col("status") != OK, F.col(name)).alias(name) for name in line_cols
    ]
    return materialize(
        parsed.groupBy("status", key_col, *invalid_line_cols).agg(*aggregates)
    )


def select_accepted(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the parsed fields of the valid lines, plus any line columns in ``keep_cols``."""
    drop_cols = [
        name for name in ("status", "split", *LINE_COLUMNS) if name not in keep_cols
    ]
    return parsed.where(F.col("status") == OK).drop(*drop_cols)


def select_rejected(parsed: DataFrame, *ignored_statuses: str) -> DataFrame:
    """Return the raw invalid lines with their ``reason``, excluding ``ignored_statuses``."""
    line_cols = [name for name in LINE_COLUMNS if name in parsed.columns]
    rejected = parsed.where(~F.col("status").isin(OK, *ignored_statuses))
    if is_file_scan(parsed):
        # Filtering a stored table is cheap, so coalesce to avoid writing a small file per core.
        rejected = rejected.coalesce(1 + estimated_bytes(parsed) // BYTES_PER_TASK)
    return rejected.select(*line_cols, F.col("status").alias("reason"))


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.make_valid_utf8("value").alias("line"),
    )
