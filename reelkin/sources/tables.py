"""Load a job's input tables by name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# A folder containing each table as NAME.parquet, or a mapping of table names to DataFrames.
Data = str | Mapping[str, DataFrame]

FILES_PER_BATCH = 1_000

_FILE_LINES = "line_no bigint, file_name string, line string"

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, tagged_at bigint",
    "rating_lines": _FILE_LINES,
    "movie_lines": _FILE_LINES,
    "people_lines": _FILE_LINES,
    "purchase_lines": _FILE_LINES,
    "graph_lines": "line_no bigint, line string",
    "name_lines": "line_no bigint, line string",
    "zones": (
        "id bigint, name string, kind string, district string, population bigint,"
        " active boolean, geo_json string"
    ),
    "zone_files": "file_no bigint, document string",
}


def load(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Load the named input table, reading files with its declared schema if it has one."""
    if isinstance(data, Mapping) or name not in SCHEMAS:
        return load_raw_table(spark, data, name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data}/{name}.parquet")


def load_raw_table(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Load the named input table, inferring the schema from its files."""
    return (
        data[name]
        if isinstance(data, Mapping)
        else spark.read.parquet(f"{data}/{name}.parquet")
    )


def load_stream(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Load the named input table as a file stream."""
    if isinstance(data, Mapping):
        return data[name]
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    # The braces make the path a glob, which can match either a folder or a single file.
    return reader.parquet(f"{data}/{{{name}}}.parquet")
