"""Read and write CSV files with headers, using an explicit or inferred schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.text import split_csv_line, fully_matches
from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import with_columns_no_pushdown
from reelkin.sources.delimited import Field, extract_fields_by_header
from reelkin.sources.lines import read_lines
from reelkin.storage.scratch import materialize

# RFC 4180 quoting, with whitespace preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so limit each file to what one task can process.
ROWS_PER_FILE = 1_000_000
# Exceeding this many distinct column names indicates that the files have no header row.
MAX_COLUMNS = 10_000

# Inferable types, narrowest to widest. Each can hold all values of the preceding types.
INFERRED_TYPES = ["int", "bigint", "double", "string"]
_INTEGER = r"[+-]?\d++"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|[+-]?Infinity"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, encoding nulls as empty cells."""
    df.write.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share the same header, with all columns as strings.

    Quoted cells may contain line breaks, so each file is read by a single task.
    """
    return spark.read.options(**_DIALECT, multiLine=True, enforceSchema=False).csv(path)


def read_raw_csv(
    spark: SparkSession, path: str, expected_columns: Iterable[str] = ()
) -> DataFrame:
    """Read CSV files with one record per line, returning a string column for each header name.

    Each file is parsed using its own header. Blank lines and lines whose first cell matches the
    header's are skipped. ``expected_columns`` are included even if no header contains them.
    """
    lines = read_lines(spark, path).where(F.col("line") != "")
    header = split_csv_line(F.min_by("line", "line_no")).alias("header")
    headers = materialize(lines.groupBy("file_name").agg(header))
    columns = (
        headers.select("file_name", F.posexplode("header").alias("place", "name"))
        .groupBy("name")
        .agg(
            F.min(F.struct("file_name", "place")).alias("first"),
            F.max("place").alias("last"),
        )
        .orderBy("first")
        .take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"The first lines of the files in {path} name over {MAX_COLUMNS} columns"
        )

    positional_names = [
        f"c{index}" for index in range(max((c.last for c in columns), default=0) + 1)
    ]
    cells = F.from_csv(
        "line",
        ", ".join(f"{name} string" for name in positional_names),
        {"escape": '"'},
    )
    parsed = with_columns_no_pushdown(
        lookup_join(lines, headers, "file_name"), cells=cells
    ).select(
        "header",
        F.array(*(f"cells.{name}" for name in positional_names)).alias("cells"),
    )
    data_rows = parsed.where(~F.trim(F.get("cells", 0)).eqNullSafe(F.get("header", 0)))

    def extract_column(name: str) -> Column:
        return F.get("cells", (F.array_position("header", name) - 1).cast("int")).alias(
            name
        )

    return data_rows.select(
        *map(
            extract_column,
            dict.fromkeys([*(c.name for c in columns), *expected_columns]),
        )
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return one row per string column, with the narrowest type that fits all its non-empty values.

    Spark's schema inference also infers dates, booleans and decimals, and parses ``1d`` as a
    number. This function considers only ``INFERRED_TYPES`` and computes counts in the same pass.
    """
    profiles = []
    for ordinal, name in enumerate(raw_df.columns, start=1):
        cell = F.nullif(raw_df[ordinal - 1], F.lit(""))
        widest_type_index = F.coalesce(
            F.max(_type_index(cell)), F.lit(INFERRED_TYPES.index("string"))
        )
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(ordinal).alias("ordinal"),
                F.get(F.lit(INFERRED_TYPES), widest_type_index).alias("inferred_type"),
                F.count("*").alias("row_count"),
                F.count(cell).alias("filled_count"),
            )
        )
    return raw_df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _type_index(cell: Column) -> Column:
    # Parsing as a decimal avoids the exception that every overflowing integer cast would raise.
    value = cell.try_cast("decimal(38,0)")
    index_by_range = (
        F.when(value.between(-(2**31), 2**31 - 1), INFERRED_TYPES.index("int"))
        .when(value.between(-(2**63), 2**63 - 1), INFERRED_TYPES.index("bigint"))
        .otherwise(INFERRED_TYPES.index("double"))
    )
    return (
        F.when(fully_matches(cell, _INTEGER), index_by_range)
        .when(fully_matches(cell, _NUMBER), INFERRED_TYPES.index("double"))
        .when(cell.isNotNull(), INFERRED_TYPES.index("string"))
    )


def read_inferred_csv(
    spark: SparkSession, path: str, fields: Sequence[Field] = ()
) -> DataFrame:
    """Read CSV files with headers, inferring types and renaming the columns listed in ``fields``."""
    column_mapping = {field.header or field.name: field.name for field in fields}
    raw_df = read_raw_csv(spark, path, column_mapping)
    return raw_df.select(
        *(
            raw_df[profile.ordinal - 1]
            .try_cast(profile.inferred_type)
            .alias(column_mapping.get(profile.column_name, profile.column_name))
            for profile in profile_columns(raw_df).collect()
        )
    )


def read_typed_csv(
    spark: SparkSession, path: str, fields: Sequence[Field]
) -> DataFrame:
    """Read quoted CSV files with headers into the given fields. Unparseable values become null."""
    return parse_typed_rows(read_lines(spark, path), fields)


def parse_typed_rows(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse numbered lines into the given fields, using each file's own header."""
    return extract_fields_by_header(lines, fields).select(
        *(field.value(F.col(field.name)) for field in fields)
    )
