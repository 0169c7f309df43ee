"""Write a job's tables, quarantined input and reports to its output folder."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelkin.storage import files
from reelkin.storage.scratch import new_scratch_path
from reelkin.storage.tables import VersionedTable

PREVIEW_ROWS = 20

log = logging.getLogger(__name__)


class BadInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


class Output:
    """Writes job output under ``folder``, defaulting to a session-scoped scratch folder."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, strict: bool = False
    ):
        self.spark = spark
        self.folder = (folder or new_scratch_path(spark)).rstrip("/")
        self.strict = strict

    def table(
        self, name: str, options: Mapping[str, str] | None = None
    ) -> VersionedTable:
        """Return the named output table, configured with optional Parquet write ``options``."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", options)

    def quarantine(self, name: str, rejected: DataFrame) -> int:
        """Write rejected rows to ``quarantine/<name>`` and return their count.

        In strict mode, write nothing and raise ``BadInputError`` if there are any.
        """
        if self.strict:
            raise_if_rejected(name, rejected)
            return 0
        observation = Observation()
        self.table(f"quarantine/{name}").publish(
            rejected.observe(observation, F.count("*").alias("n"))
        )
        count = observation.get["n"]
        log.info("Quarantined %d rows of %s", count, name)
        return count

    def report(self, name: str, lines: Iterable[str]) -> None:
        """Log a short human-readable report and write it to ``reports/<name>``."""
        text = "\n".join(lines)
        log.info("%s", text)
        with self.table(f"reports/{name}").new_version() as path:
            files.create(self.spark, f"{path}/report.txt", text + "\n")


def raise_if_rejected(name: str, rejected: DataFrame) -> None:
    """Raise ``BadInputError`` with an example row if any rows were rejected."""
    example = rejected.first()
    if example is not None:
        raise BadInputError(f"Bad row in {name}: {example.asDict()}")


def format_schema(name: str, df: DataFrame) -> list[str]:
    """Format a DataFrame's column names and types as report lines."""
    return [
        f"Schema of {name}",
        *(f"  {column}: {dtype}" for column, dtype in df.dtypes),
    ]


def format_preview(name: str, df: DataFrame) -> list[str]:
    """Format up to ``PREVIEW_ROWS`` rows of a DataFrame as report lines."""
    rows = [df.columns, *df.take(PREVIEW_ROWS)]
    cells = [("null" if value is None else str(value) for value in row) for row in rows]
    return [f"Preview of {name}", *("  " + " | ".join(row) for row in cells)]


def format_metric(name: str, value: float | None) -> str:
    """Format a metric as a report line."""
    return f"{name}: {'none' if value is None else format(value, '.4f')}"
