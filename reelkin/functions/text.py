"""Column expressions for splitting and cleaning text lines.

The patterns use possessive quantifiers to run in linear time and constant stack space,
regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unsigned ID guaranteed to fit in 64 bits.
ID_PATTERN = "[0-9]{1,18}"

_CSV_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'
_TOKEN_PATTERN = r'(?:[^\s"]++|"[^"]*+")++'
_PADDING_PATTERN = r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_padding(text: Column) -> Column:
    """Strip spaces and control characters from both ends."""
    return F.regexp_replace(text, _PADDING_PATTERN, "")


def unquote(text: Column) -> Column:
    """Remove all double quotes, then trim padding."""
    return trim_padding(F.replace(text, F.lit('"')))


def has_balanced_quotes(line: Column) -> Column:
    """Check whether every opening double quote is closed."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 0


def split_csv_line(line: Column) -> Column:
    """Split on commas outside double quotes and unquote each field, preserving empty fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    is_plain = fully_matches(line, r'[^"\x00-\x20]*+')
    return F.when(is_plain, F.split(line, ",")).otherwise(
        F.transform(raw_fields, unquote)
    )


def split_quoted_tokens(line: Column) -> Column:
    """Split on runs of whitespace outside double quotes. Tokens keep their quotes."""
    return F.regexp_extract_all(line, F.lit(_TOKEN_PATTERN), 0)
