"""Read and write similarity tables as text, one ``((item_a,item_b),(score,strength))`` per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.text import fully_matches
from reelkin.operators.layout import with_columns_no_pushdown

_INTEGER = r"-?\d++"
_DOUBLE = r"-?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN"
_LINE = rf"\(\({_INTEGER},{_INTEGER}\),\((?:{_DOUBLE}),{_INTEGER}\)\)"


def write_similarity_text(
    similarities: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Write similarities to a folder of text files. Scores round-trip exactly.

    Spark reads the files transparently with any ``compression``, including ``none``. Lines with
    the same strength share a suffix, so they compress better when adjacent in the input.
    """
    pair = F.concat_ws(",", "item_a", "item_b")
    metrics = F.concat_ws(",", "score", "strength")
    line = F.concat(F.lit("(("), pair, F.lit("),("), metrics, F.lit("))"))
    lines = similarities.select(line)
    lines.write.option("zlib.compress.level", "FOUR").text(
        path, compression=compression
    )


def read_similarity_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed columns and raw ``line``. NaN scores become 0; malformed lines raise an error."""
    line = F.col("line")
    parse_error = F.raise_error(F.concat(F.lit("Malformed similarity line: "), line))
    fields = F.when(fully_matches(line, _LINE), F.split(line, ",")).otherwise(
        parse_error
    )

    def parse_number(index: int, data_type: str):
        text = F.btrim(F.col("cells")[index], F.lit("()"))
        return F.coalesce(text.try_cast(data_type), parse_error)

    return with_columns_no_pushdown(
        spark.read.text(path).toDF("line"), cells=fields
    ).select(
        parse_number(0, "bigint").alias("item_a"),
        parse_number(1, "bigint").alias("item_b"),
        F.nanvl(parse_number(2, "double"), F.lit(0.0)).alias("score"),
        parse_number(3, "bigint").alias("strength"),
        line,
    )
