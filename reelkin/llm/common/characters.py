"""Character class lookup tables for bytes and Unicode code points."""

import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.common.ragged import Ragged, bounds_of

NUM_CODE_POINTS = sys.maxunicode + 1
# The characters with Unicode's White_Space property.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_SURROGATES = range(0xD800, 0xE000)


def to_code_points(texts: pa.Array) -> Ragged:
    """Decode each text into a row of Unicode code points."""
    decoded = str(Ragged.from_binary(texts).values, "utf-8")
    values = np.frombuffer(decoded.encode("utf-32-le"), "<u4")
    return Ragged(values, bounds_of(pc.utf8_length(texts).to_numpy()))


def is_ascii_space(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes or code points that are ASCII whitespace."""
    return (values == 0x20) | ((values >= 0x09) & (values <= 0x0D))


@cache
def letters() -> np.ndarray:
    """Return a boolean lookup table for Unicode category L, indexed by code point."""
    return _table(pc.utf8_is_alpha)


@cache
def numbers() -> np.ndarray:
    """Return a boolean lookup table for Unicode category N, indexed by code point."""
    return _table(pc.utf8_is_numeric)


@cache
def capitals() -> np.ndarray:
    """Return a boolean lookup table for uppercase letters, indexed by code point."""
    return _table(pc.utf8_is_upper) & letters()


def _table(predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    code_points = np.arange(NUM_CODE_POINTS, dtype="<u4")
    code_points[_SURROGATES] = 0
    encoded = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    byte_lengths = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], code_points, side="right"
    )
    characters = Ragged(encoded, bounds_of(byte_lengths)).to_binary().cast(pa.string())
    return predicate(characters).to_numpy(zero_copy_only=False)
