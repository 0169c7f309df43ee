"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a DataFrame as Parquet truncates its lineage, survives executor loss and gives the
optimizer accurate size statistics. Each application has its own folder, which is deleted on exit.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelkin.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch tables are written once and fully scanned, so dictionary encoding and statistics are not
# worth the overhead.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Parquet options that roughly halve the size of a large table of ids and low-cardinality values.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "true"}

_application_folders: dict[tuple[str, str], str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Paths the innermost ``temporary_tables`` block deletes on exit: its folder, then its checkpoints.
_scoped_paths: ContextVar[list[str] | None] = ContextVar("enclosed_paths", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which all executors can access."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    # In local mode the driver is the only executor, so its working folder counts as shared.
    sc.setCheckpointDir(Path(SparkFiles.getRootDirectory(), "checkpoints").as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path inside this application's scratch folder."""
    cleanup_paths = _scoped_paths.get()
    return f"{cleanup_paths[0] if cleanup_paths else get_application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables and checkpoints created inside the block when it exits."""
    cleanup_paths = [new_scratch_path(spark)]
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in cleanup_paths:
            _delete(spark, path)


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table with optional Parquet ``options`` and read it back."""
    if df in _table_paths:
        return df
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.options(**_WRITE_OPTIONS).options(**options or {}).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _table_paths[table] = path
    return table


def materialize_with_metrics(
    df: DataFrame, options: Mapping[str, str] | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_exprs), options), observation.get


def read_scratch_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Read scratch tables with the same schema in a single scan, which is cheaper than a union."""
    paths = [_table_paths[table] for table in tables]
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*paths)


def delete_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. They must no longer be in use."""
    for table in tables:
        _delete(table.sparkSession, _table_paths.pop(table))


def freeze(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``materialize``, this preserves partitioning and ordering."""
    spark = df.sparkSession
    folder = get_shared_folder(df.sparkSession)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    checkpointed = df.checkpoint()
    checkpoint_path = (
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    if cleanup_paths := _scoped_paths.get():
        cleanup_paths.append(checkpoint_path)
    else:
        _delete_on_exit(spark, checkpoint_path)
    return checkpointed


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder, creating it on first use."""
    shared_folder = get_shared_folder(spark).rstrip("/")
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _application_folders:
        folder = f"{shared_folder}/reelkin-{uuid.uuid4().hex}"
        fs, hadoop_path = files.get_fs_and_path(spark, folder)
        fs.mkdirs(hadoop_path)
        _delete_on_exit(spark, folder)
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]


def _delete(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, scratch_path)
    fs.delete(hadoop_path, True)


def _delete_on_exit(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, scratch_path)
    fs.deleteOnExit(hadoop_path)
