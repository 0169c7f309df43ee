"""Rule-based detection of PII in standard formats, using regular expressions and checksums."""

from collections.abc import Callable
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A PII span of a given kind over the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    weighted = (
        int(digit) << (position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    return 12 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# (*SKIP) resumes the search after a failed run instead of retrying at each of its characters.
# This gives the same matches and keeps matching time linear in the length of the run.
_RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
STANDARD_KINDS = tuple(_RULES)


def find_confirmed_spans(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches and return those that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
