"""Parse delimited lines into typed fields, by position or by header name.

Invalid lines are not silently dropped and do not fail the job. Each line gets a ``status``, and
its fields are null unless the status is ``ok``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.functions.text import split_csv_line, fully_matches, has_balanced_quotes
from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import with_columns_no_pushdown, repartition_across_cores
from reelkin.sources.lines import OK

# Plain integers, with the digit count limited so they cannot overflow their type.
TYPE_PATTERNS = {"int": "[+-]?[0-9]{1,9}", "bigint": "[+-]?[0-9]{1,18}"}


@dataclass(frozen=True)
class Field:
    """A column definition for a delimited file.

    A cell is valid if it fully matches ``pattern``, which defaults to the pattern for its type.
    If neither exists, it must cast to ``data_type``. ``header`` is the name in the header row.
    """

    name: str
    data_type: str = "string"
    pattern: str | None = None
    header: str | None = None

    def is_valid(self, cell: Column) -> Column:
        """Check whether the cell is a valid value for this field."""
        pattern = self.pattern or TYPE_PATTERNS.get(self.data_type)
        if pattern:
            return fully_matches(cell, pattern)
        return cell.try_cast(self.data_type).isNotNull()

    def value(self, cell: Column) -> Column:
        """Cast the cell to this field's type, or return null if ``status`` is not ``ok``."""
        return F.when(F.col("status") == OK, cell.try_cast(self.data_type)).alias(
            self.name
        )


def fields_from_schema(schema: str) -> list[Field]:
    """Build fields from a DDL string like ``id bigint, name string``. Requires an active session."""
    return [
        Field(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(schema)
    ]


def parse_positional(
    lines: DataFrame, fields: Sequence[Field], delimiter: str = ","
) -> DataFrame:
    """Parse headerless lines without unquoting or trimming. Extra cells are ignored.

    ``status`` is ``ok``, ``short`` or ``bad_number``.
    """
    tokens = F.split("line", re.escape(delimiter), len(fields) + 1)
    tokenized = with_columns_no_pushdown(repartition_across_cores(lines), _cells=tokens)
    cells = [F.get("_cells", position) for position in range(len(fields))]
    status = (
        F.when(F.size("_cells") < len(fields), "short")
        .when(_all_valid(fields, cells), OK)
        .otherwise("bad_number")
    )
    values = map(Field.value, fields, cells)
    return tokenized.withColumn("status", status).select(
        *lines.columns, "status", *values
    )


def extract_fields_by_header(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Extract each field as an unquoted, trimmed string from CSV files with headers.

    Each file's first line is its header, so column order may vary between files; missing columns
    are null. Lines whose first cell matches the header's are skipped. ``status`` is ``ok``, or
    ``malformed`` for a line with unbalanced quotes or fewer cells than its header.
    """
    header = split_csv_line(F.min_by("line", "line_no"))
    headers = lines.groupBy("file_name").agg(header.alias("header"))
    field_indices = [
        F.array_position("header", field.header or field.name) - 1 for field in fields
    ]
    file_layouts = headers.select(
        "file_name",
        F.get("header", 0).alias("_first"),
        F.size("header").alias("_width"),
        F.array(*field_indices).cast("array<int>").alias("_places"),
    )

    line = F.col("line")
    lines_with_layout = lookup_join(
        repartition_across_cores(lines), file_layouts, "file_name"
    )
    tokenized = with_columns_no_pushdown(
        lines_with_layout,
        _cells=split_csv_line(line),
        _balanced=has_balanced_quotes(line),
    )
    data_rows = tokenized.where(F.get("_cells", 0) != F.col("_first"))
    is_well_formed = F.col("_balanced") & (F.size("_cells") >= F.col("_width"))
    string_columns = [
        Field(field.name).value(F.get("_cells", F.col("_places")[index]))
        for index, field in enumerate(fields)
    ]
    validated = data_rows.withColumn(
        "status", F.when(is_well_formed, OK).otherwise("malformed")
    )
    return validated.select(*lines.columns, "status", *string_columns)


def parse_with_header(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Validate and cast the output of ``extract_fields_by_header``.

    Lines with an invalid cell get the status ``bad_value``.
    """
    cells = [F.col(field.name) for field in fields]
    status = (
        F.when(F.col("status") != OK, F.col("status"))
        .when(_all_valid(fields, cells), OK)
        .otherwise("bad_value")
    )
    validated = with_columns_no_pushdown(
        extract_fields_by_header(lines, fields), _status=status
    )
    values = map(Field.value, fields, cells)
    return validated.withColumn("status", F.col("_status")).select(
        *lines.columns, "status", *values
    )


def _all_valid(fields: Sequence[Field], cells: Sequence[Column]) -> Column:
    checks = [
        field.is_valid(cell)
        for field, cell in zip(fields, cells)
        if field.pattern or field.data_type != "string"
    ]
    return reduce(and_, checks, F.lit(True))
