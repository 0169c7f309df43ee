"""Shared numeric expressions and guards against floating-point error."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 9


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def desc_rounded(score_col: str) -> Column:
    """Sort descending by rounded score, so floating-point summation order does not break ties."""
    return F.round(score_col, DECIMALS).desc()


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero values left by floating-point cancellation with exactly 0."""
    return F.when(F.abs(value) < 10.0**-DECIMALS, 0.0).otherwise(value)


def cosine_similarity(xy: Column, xx: Column, yy: Column) -> Column:
    """Compute cosine similarity from a dot product and squared norms, or 0 if undefined."""
    return F.coalesce(
        F.nanvl(F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy)), F.lit(0.0)), F.lit(0.0)
    )


def root_mean_square(value: Column) -> Column:
    """Return an aggregate expression for the root mean square of a column."""
    return F.sqrt(F.avg(value * value))


def array_sum(elements: Column, func: Callable[..., Column]) -> Column:
    """Sum ``func(element)`` or ``func(element, index)`` over an array."""
    return F.aggregate(F.transform(elements, func), F.lit(0.0), lambda acc, x: acc + x)
