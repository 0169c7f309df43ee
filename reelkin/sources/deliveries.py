"""Load a job's input tables from their source files or database."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelkin.sources.csv_files import read_inferred_csv, read_typed_csv
from reelkin.sources.geojson import read_documents
from reelkin.sources.jdbc import Database, read_table
from reelkin.sources.layouts import MOVIES, RATINGS, TAGS
from reelkin.sources.lines import read_lines, stream_lines
from reelkin.sources.tables import load, load_stream

CSV_TABLES = {"ratings": RATINGS, "movies": MOVIES, "movie_tags": TAGS}
LINE_TABLES = (
    "rating_lines",
    "movie_lines",
    "people_lines",
    "purchase_lines",
    "graph_lines",
    "name_lines",
)

# The source format each table supports as an alternative to Parquet.
SOURCE_FORMATS = {
    **dict.fromkeys(CSV_TABLES, "headed CSV files"),
    **dict.fromkeys(LINE_TABLES, "text files"),
    "zone_files": "GeoJSON files",
    "zones": "a database table, given DB_URL, DB_USER and DB_PASSWORD in the environment",
}


class MissingInputError(LookupError):
    """Raised when no location is configured for a required input table."""


class InputCatalog(dict):
    """A mapping of table names to DataFrames, loaded lazily on first access.

    ``locations`` maps table names to their sources; other tables come from the Parquet ``folder``.
    The table named by ``stream`` is read as a stream (of lines, for a text source). With
    ``infer_types``, CSV column types are inferred from the data instead of the declared fields.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, str],
        folder: str | None = None,
        stream: str | None = None,
        infer_types: bool = False,
    ):
        super().__init__()
        self._spark = spark
        self._locations = locations
        self._folder = folder
        self._stream = stream
        self._infer_types = infer_types

    def __missing__(self, name: str) -> DataFrame:
        if name in self._locations:
            self[name] = self._reader(name)(self._spark, self._locations[name])
        elif self._folder:
            reader = load_stream if name == self._stream else load
            self[name] = reader(self._spark, self._folder, name)
        else:
            raise MissingInputError(
                f"This job reads {name}, but no location was given for it"
            )
        return self[name]

    def _reader(self, name: str):
        if name == self._stream:
            return stream_lines
        if name in CSV_TABLES:
            reader = read_inferred_csv if self._infer_types else read_typed_csv
            return partial(reader, fields=CSV_TABLES[name])
        if name in LINE_TABLES:
            return read_lines
        if name == "zone_files":
            return read_documents
        return lambda spark, table: read_table(
            spark, Database.from_environment(), table
        )
