"""Reports on the people files: ``id,name,age,num_friends`` lines without a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.layout import union_by_name
from reelkin.operators.ranking import median_by_group
from reelkin.sources.delimited import parse_positional
from reelkin.sources.layouts import PEOPLE
from reelkin.sources.lines import select_accepted, materialize_parsed, select_rejected
from reelkin.sources.tables import Data, load
from reelkin.storage.output import PREVIEW_ROWS, Output, format_preview, format_schema

TEENAGERS = "SELECT id, name, age, num_friends FROM people WHERE age BETWEEN 13 AND 19"


def typed_people(spark: SparkSession, data: Data) -> DataFrame:
    """Return the valid lines as typed rows."""
    return select_accepted(_parse_people(spark, data))


def people_names(spark: SparkSession, data: Data) -> DataFrame:
    """Return all names, including duplicates."""
    return typed_people(spark, data).select("name")


def people_younger_than(spark: SparkSession, data: Data, age: int = 21) -> DataFrame:
    """Return people younger than ``age``."""
    return _filter_younger_than(typed_people(spark, data), age)


def people_aged(
    spark: SparkSession, data: Data, youngest: int = 13, oldest: int = 19
) -> DataFrame:
    """Return people aged between ``youngest`` and ``oldest``, inclusive."""
    return typed_people(spark, data).where(F.col("age").between(youngest, oldest))


def people_per_age(spark: SparkSession, data: Data) -> DataFrame:
    """Count people by age."""
    return _count_by_age(typed_people(spark, data))


def future_ages(spark: SparkSession, data: Data, years: int = 10) -> DataFrame:
    """Return each person's name and their age after the given number of years."""
    return _add_years_to_age(typed_people(spark, data), years)


def people_preview(
    spark: SparkSession, data: Data, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first valid input lines as typed rows."""
    return (
        select_accepted(_parse_people(spark, data), "line_no")
        .orderBy("line_no")
        .limit(rows)
    )


def sql_over_view(
    spark: SparkSession,
    data: Data,
    statement: str = TEENAGERS,
    out: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Register the valid rows as the temp view ``people`` and run a SQL statement against it.

    The default statement selects teenagers.
    """
    output = Output(spark, out, strict)
    parsed = materialize_parsed(_parse_people(spark, data))
    output.quarantine("people_lines", select_rejected(parsed))
    people = select_accepted(parsed)
    output.report("people_schema", format_schema("people", people))
    people.createOrReplaceTempView("people")
    return spark.sql(statement)


def people_profile(
    spark: SparkSession, data: Data, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Build four reports from one read of the input and union them, labeled by ``section``."""
    output = Output(spark, out, strict)
    parsed = materialize_parsed(_parse_people(spark, data))
    output.quarantine("people_lines", select_rejected(parsed))
    people = select_accepted(parsed)
    sections = {
        "names": people.select("name"),
        "under_21": _filter_younger_than(people, 21),
        "age_counts": _count_by_age(people),
        "age_plus_10": _add_years_to_age(people, 10),
    }
    previews = [
        line for name, df in sections.items() for line in format_preview(name, df)
    ]
    output.report("people_profile", format_schema("people", people) + previews)
    combined = union_by_name(
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    return combined.select("section", *people.columns, "people_count")


def friends_by_age(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the mean, exact median and maximum friend count by age."""
    people = typed_people(spark, data)
    summary = people.groupBy("age").agg(
        F.count("*").alias("people_count"),
        F.avg("num_friends").alias("mean_friends"),
        F.max("num_friends").alias("max_friends"),
    )
    return summary.join(median_by_group(people, "age", "num_friends"), "age").select(
        "age",
        "people_count",
        "mean_friends",
        F.col("median").alias("median_friends"),
        "max_friends",
    )


def _parse_people(spark: SparkSession, data: Data) -> DataFrame:
    return parse_positional(load(spark, data, "people_lines"), PEOPLE)


def _filter_younger_than(people: DataFrame, age: int) -> DataFrame:
    return people.where(F.col("age") < age)


def _count_by_age(people: DataFrame) -> DataFrame:
    return people.groupBy("age").agg(F.count("*").alias("people_count"))


def _add_years_to_age(people: DataFrame, years: int) -> DataFrame:
    return people.select("name", (F.col("age") + years).alias("age"))
