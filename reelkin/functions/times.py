"""UTC date fields derived from epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
# 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_timestamp(seconds: Column) -> Column:
    """Check whether an epoch timestamp falls in the years 1970 to 9999."""
    return seconds.between(0, MAX_EPOCH_SECONDS)


def utc_date(seconds: Column) -> Column:
    """Return the UTC date of an epoch timestamp, or null if it is null or out of range."""
    return F.when(
        is_valid_timestamp(seconds),
        F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int")),
    )


def utc_year(seconds: Column) -> Column:
    """Return the UTC year of an epoch timestamp, or null if it is null or out of range."""
    return F.year(utc_date(seconds))
