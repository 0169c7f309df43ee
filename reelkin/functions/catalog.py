"""Column expressions for parsing catalogue titles and genres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.functions.text import trim_padding, unquote

# The catalogue's placeholder for an empty genre list.
NO_GENRES = "(no genres listed)"

_TRAILING_YEAR = r"\(([0-9]{4})\)\z"


def parse_genres(genres: Column) -> Column:
    """Parse ``|``-delimited genres into a sorted, distinct array. Null yields an empty array."""
    tokens = F.split(F.coalesce(genres, F.lit("")), r"\|")
    return F.sort_array(F.array_except(tokens, F.lit(["", NO_GENRES])))


def extract_title_name(title: Column) -> Column:
    """Strip quotes, padding and the trailing ``(year)`` from a title."""
    return trim_padding(F.regexp_replace(unquote(title), _TRAILING_YEAR, ""))


def extract_title_year(title: Column) -> Column:
    """Extract the trailing ``(year)`` from a title as an integer, or null if absent."""
    return F.regexp_extract(unquote(title), _TRAILING_YEAR, 1).try_cast("int")
