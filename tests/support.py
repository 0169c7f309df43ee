"""Test helpers for building small tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def make_tables(spark: SparkSession, **rows_by_table: Iterable) -> dict[str, DataFrame]:
    """Build a job's input DataFrames from tuples. Lines and documents may be plain strings."""

    def to_row(table_name: str, row_number: int, row: tuple | str) -> tuple:
        if not isinstance(row, str):
            return tuple(row)
        return (
            (row_number, "file", row)
            if "file_name" in SCHEMAS[table_name]
            else (row_number, row)
        )

    return {
        table_name: spark.createDataFrame(
            [
                to_row(table_name, row_number, row)
                for row_number, row in enumerate(rows, start=1)
            ],
            SCHEMAS[table_name],
        ).coalesce(2)
        for table_name, rows in rows_by_table.items()
    }


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a Parquet table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Compare rows as multisets, tolerating floating-point error from summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_max_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def get_io_bytes(spark: SparkSession, job_ids: Iterable[int]) -> int:
    """Return the total shuffle write, disk spill and output bytes of completed Spark jobs."""
    stages = _get_stages(spark, job_ids)
    return sum(
        s.shuffleWriteBytes() + s.diskBytesSpilled() + s.outputBytes() for s in stages
    )


def count_rows_read(spark: SparkSession, job_ids: Iterable[int]) -> int:
    """Count the rows read from files by the given completed Spark jobs."""
    return sum(stage.inputRecords() for stage in _get_stages(spark, job_ids))


def run_sql(query: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query over a directory of Parquet tables."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(query)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that the schema and rows match a DuckDB query, and return the row count."""
    expected = run_sql(query, data_dir)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    actual = list(zip(*df.toArrow().to_pydict().values()))
    assert_same_rows(actual, expected.fetchall())
    return len(actual)


def get_table_bytes(output_dir: Path | str, table_name: str) -> int:
    """Return the total size in bytes of a table's data files in the output directory."""
    return sum(
        file.stat().st_size for file in Path(output_dir, table_name).rglob("part-*")
    )


def read_report_lines(output_dir: Path | str, name: str) -> list[str]:
    """Read the lines of the latest report with the given name in the output directory."""
    return (
        max(Path(output_dir).glob(f"reports/{name}/*/report.txt"))
        .read_text()
        .splitlines()
    )


def read_report_metrics(output_dir: Path | str, name: str) -> list[float]:
    """Parse the values from a report with one metric per line."""
    return [
        float(line.rpartition(": ")[2]) for line in read_report_lines(output_dir, name)
    ]


def _get_stages(spark: SparkSession, job_ids: Iterable[int]) -> Iterator:
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long sessions soon evict skipped stages from the status store. They did no I/O, so omit them.
    return map(
        jvm_sc.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    )


def _sort_key(row: tuple) -> list:
    return [
        (0,) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    ]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
    return a == b
