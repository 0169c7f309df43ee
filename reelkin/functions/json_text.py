"""Strict, lossless JSON parsing on top of ``from_json``.

By default, ``from_json`` accepts single quotes, ignores trailing content after the first value and
reformats numbers, turning ``1.50`` into ``1.5``. These expressions work around that behaviour.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_OBJECT_LIKE_ELEMENT = r'[\[,]\s*+"(?:\{|\\u007[bB])'
_REFORMATTED_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"
_NEXT_MEMBER_NUMBER = rf'\G((?:[^":]++|{_STRING}|:(?!\s*+(?:{_REFORMATTED_NUMBER})))*+:\s*+)({_REFORMATTED_NUMBER})'


def parse_object(text: Column, schema: str) -> Column:
    """Parse text with ``schema``, returning null unless it is exactly one valid JSON object.

    For validation, the text is wrapped as the first element of a two-element array. The parser
    only reaches the second element, a checksum, if the text has no trailing content.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_sum":'), checksum.cast("string"), F.lit("}]")
    )
    parsed_checksum = F.get(
        F.from_json(wrapped, "array<struct<_sum bigint>>", _STRICT_JSON_OPTIONS), 1
    )["_sum"]
    return F.when(
        text.rlike(r"\A\s*+\{") & (parsed_checksum == checksum),
        F.from_json(text, schema),
    )


def protect_numbers(text: Column) -> Column:
    """Wrap numeric field values in marker objects where parsing would otherwise reformat them."""
    return F.regexp_replace(text, _NEXT_MEMBER_NUMBER, r'$1{"\\u0000":"$2"}')


def restore_numbers(text: Column) -> Column:
    """Undo ``protect_numbers`` in any part of the parsed text."""
    return F.regexp_replace(text, r'\{"\\u0000":"([^"]*+)"\}', "$1")


def are_objects(text: Column, field: str, elements: Column) -> Column:
    """Check whether each of the ``elements`` parsed from the array ``field`` is a JSON object.

    When parsed as strings, objects and string-encoded objects are indistinguishable. If any array
    in ``text`` has such a string, the field is reparsed with its strings blanked to disambiguate.
    """
    blanked = F.regexp_replace(
        F.from_json(text, f"{field} string")[field], _STRING, '""'
    )
    reparsed = F.when(
        text.rlike(_OBJECT_LIKE_ELEMENT), F.from_json(blanked, "array<string>")
    )
    return F.transform(
        reparsed.otherwise(elements), lambda element: element.startswith("{")
    )
