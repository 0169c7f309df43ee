"""Parsers for the co-appearance graph's text formats: adjacency lines and name lines."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelkin.functions.text import (
    ID_PATTERN,
    fully_matches,
    split_quoted_tokens,
    has_balanced_quotes,
    unquote,
)
from reelkin.operators.layout import with_columns_no_pushdown, repartition_across_cores
from reelkin.sources.lines import OK, select_accepted, select_rejected
from reelkin.storage.output import Output
from reelkin.storage.scratch import materialize


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse ``vertex neighbor neighbor ...`` lines into ``src`` and ``neighbors``.

    ``status`` is ``ok``, ``blank`` or ``bad_token``.
    """
    line = F.col("line")
    status = (
        F.when(line.rlike(r"\A\s*+\z"), "blank")
        .when(fully_matches(line, rf"\s*+(?:{ID_PATTERN}+(?:\s++|\z))++"), OK)
        .otherwise("bad_token")
    )
    ids = F.regexp_extract_all(line, F.lit("[0-9]++"), 0).try_cast("array<bigint>")
    return (
        with_columns_no_pushdown(repartition_across_cores(lines), status=status)
        .withColumn("ids", F.when(F.col("status") == OK, ids))
        .select(
            *lines.columns,
            "status",
            F.get("ids", 0).alias("src"),
            F.slice("ids", 2, F.array_size("ids")).alias("neighbors"),
        )
    )


def adjacency_lists(lines: DataFrame) -> DataFrame:
    """Return ``vertex`` and ``neighbors`` for each valid line. A vertex may have multiple lines."""
    return valid_adjacency_lists(parse_adjacency(lines))


def valid_adjacency_lists(parsed: DataFrame) -> DataFrame:
    """Return the same result as ``adjacency_lists`` from already parsed lines."""
    return select_accepted(parsed, "line_no").withColumnRenamed("src", "vertex")


def bad_adjacency_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that contain non-id tokens, ignoring blank lines."""
    return select_rejected(parsed, "blank")


def parse_names(lines: DataFrame) -> DataFrame:
    """Parse ``id "NAME"`` lines into ``id`` and ``name`` (the second token only).

    ``status`` is ``ok``, ``unbalanced_quotes``, ``no_name`` or ``bad_id``.
    """
    line = F.col("line")
    id_token = unquote(F.get("_tokens", 0))
    name_token = unquote(F.get("_tokens", 1))
    status = (
        F.when(~has_balanced_quotes(line), "unbalanced_quotes")
        .when(F.size("_tokens") < 2, "no_name")
        .when(fully_matches(id_token, ID_PATTERN), OK)
        .otherwise("bad_id")
    )
    is_valid = F.col("status") == OK
    return (
        with_columns_no_pushdown(
            repartition_across_cores(lines), _tokens=split_quoted_tokens(line)
        )
        .withColumn("status", status)
        .select(
            *lines.columns,
            "status",
            F.when(is_valid, id_token.try_cast("bigint")).alias("id"),
            F.when(is_valid, name_token).alias("name"),
        )
    )


def vertex_names(lines: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Return the first ``name`` by line number per ``vertex``, filtered to ``vertices`` if given."""
    names = select_accepted(parse_names(lines), "line_no").withColumnRenamed(
        "id", "vertex"
    )
    if vertices is not None:
        names = names.join(vertices, "vertex", "semi")
    return names.groupBy("vertex").agg(F.min_by("name", "line_no").alias("name"))


def with_names(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the ``name`` of each ``vertex`` to a small DataFrame, or null if there is no match."""
    df = materialize(df)
    return df.join(vertex_names(lines, df), "vertex", "left")


def bad_name_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines with an invalid id or unbalanced quotes, ignoring missing names."""
    return select_rejected(parsed, "no_name")


def quarantine_and_lookup_names(
    output: Output, lines: DataFrame, *vertices: int
) -> list[str | None]:
    """Quarantine invalid name lines and look up the names of a few vertices in the same pass."""
    observation = Observation()
    name_exprs = [
        F.min_by("name", F.when(F.col("id") == v, F.col("line_no"))) for v in vertices
    ]
    metrics = (expr.alias(str(i)) for i, expr in enumerate(name_exprs))
    rejected = bad_name_lines(parse_names(lines).observe(observation, *metrics))
    # Strict mode stops at the first invalid line, so materialize to give the lookup a full scan.
    output.quarantine(
        "name_lines", materialize(rejected) if output.strict else rejected
    )
    return [observation.get[str(i)] for i in range(len(vertices))]
