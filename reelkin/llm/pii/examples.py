"""Synthetic labelled examples for training the span model when a corpus has no annotations.

All values are randomly generated from per-kind formats; no real personal data is used. Hard
negatives are numbers and codes that resemble PII but are not.
"""

import random
import string
from collections.abc import Callable

from reelkin.llm.pii.crf import Example
from reelkin.llm.pii.patterns import Span, passes_luhn

# Format placeholders: # is any digit, N a digit from 2 to 9, x a hex digit, U an uppercase letter.
_PLACEHOLDERS = {
    "#": string.digits,
    "N": string.digits[2:],
    "x": string.digits + "abcdef",
    "U": string.ascii_uppercase,
}
PHONE_FORMATS = (
    "+1 (###) ###-####",
    "+1 ###-###-####",
    "+1-###-###-####",
    "+N# ## #### ####",
    "+N# ### #######",
    "+N# # ## ## ## ##",
    "+N# ### ### ###",
    "+N##########",
    "+N# (0)## ######",
    "(N##) ###-####",
    "(N##)###-####",
    "N##-###-####",
    "N##.###.####",
    "1-N##-###-####",
    "0# ## ## ## ##",
    "0## #### ####",
    "0###/#######",
)
IBAN_FORMATS = (
    "UU## #### #### #### #### ##",
    "UU## UUUU #### #### #### ##",
    "UU## #### #### #### #### ####",
    "UU####################",
    "UU##UUUU##############",
)
IPV6_FORMATS = (
    "2xxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx",
    "2xxx:xxx:xxxx::xxxx:xxx:xxxx",
)
NEGATIVE_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "######",
    "########",
    "N#########",
    "1############",
    "19##",
    "20##",
    "19##-20##",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#.0#.20##",
    "1#:##",
    "1#:##:##",
    "20##-0#-1# 1#:##:##",
    "#.#",
    "#.#.#",
    "v#.##.#",
    "##.#.#####.####",
    "#.########",
    "##%",
    "$#,###.##",
    "#,###,###",
    "# ### ###",
    "+#.#",
    "-##.###",
    "+##",
    "(####)",
    "[##]",
    "###-###",
    "## ## ## ## ## ##",
    "# # # #",
    "19## 19## 20## 20##",
    "#### ####",
    "N##.N##.N##.N##",
    "97#-#-###-#####-#",
    "UU-####",
    "U#",
    "UUUU#UU#UUUU##UUUUUU",
    "xxxxxxx",
    "x" * 18,
    "x" * 32,
    "x" * 40,
    "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx",
    "@UUUUU",
    "## @ #.##",
    "UUUU@#.#.#",
)
CONTEXT_WORDS = {
    "email": ("email", "e-mail", "mail", "contact", "mailto", "correo", "courriel"),
    "ip": ("IP", "host", "server", "address", "client"),
    "card": ("card", "card number", "credit card", "visa", "Karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "Telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("SSN", "social security", "social security number"),
    "iban": ("IBAN", "account", "Konto", "compte", "cuenta"),
}
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "order",
    "ISBN",
    "page",
    "id",
    "invoice",
    "serial",
    "date",
    "total",
    "key",
)


def generate_labelled_examples(num_examples: int, seed: int = 0) -> list[Example]:
    """Generate short random texts containing entities and hard negatives, with the entity spans."""
    draw = random.Random(seed)
    return [_generate_example(draw) for _ in range(num_examples)]


def _generate_example(draw: random.Random) -> Example:
    text, spans = _random_filler(draw), []
    for _ in range(draw.choice((1, 1, 2))):
        kind = draw.choice([*_ENTITY_GENERATORS, "phone", *[None] * 5])
        has_context = draw.random() < 0.3
        value = (
            _ENTITY_GENERATORS[kind](draw, has_context)
            if kind
            else _fill_random_format(draw, NEGATIVE_FORMATS)
        )
        if has_context:
            text += draw.choice(
                CONTEXT_WORDS.get(kind, NEGATIVE_CONTEXT_WORDS)
            ) + draw.choice((" ", ": ", " is ", "="))
        opening, closing = draw.choice(["()", '""', "<>", *[("", "")] * 17])
        text += opening
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + closing + _random_separator(draw) + _random_filler(draw)
    return text.rstrip(), spans


def _fill_random_format(draw: random.Random, formats: tuple[str, ...]) -> str:
    return "".join(
        draw.choice(_PLACEHOLDERS.get(char, char)) for char in draw.choice(formats)
    )


def _random_word(draw: random.Random) -> str:
    return "".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 9)))


def _random_separator(draw: random.Random) -> str:
    noise = draw.choice(string.punctuation) * draw.randint(1, 3)
    return draw.choice([*[""] * 9, ".", ".", ",", ",", noise]) + draw.choice(
        "       \n"
    )


def _random_filler(draw: random.Random) -> str:
    return "".join(
        _random_word(draw) + _random_separator(draw)
        for _ in range(draw.choice((0, 1, 2, 2, 3, 3)))
    )


def _random_email(draw: random.Random, _: bool) -> str:
    def random_part() -> str:
        return _random_word(draw) + _fill_random_format(draw, ("", "", "", "#", "##"))

    username = random_part()
    for _ in range(draw.choice((0, 1, 1, 2))):
        username += draw.choice("...._-+")
        username += draw.choice(
            (random_part(), random_part(), _fill_random_format(draw, ("##", "####")))
        )
    domain = random_part() + "".join(
        draw.choice("..-") + random_part() for _ in range(draw.choice((0, 0, 1, 2)))
    )
    return (
        f"{username}{draw.choice(['@'] * 9 + [' @ '])}{domain}.{_random_word(draw)[:3]}"
    )


def _random_ip(draw: random.Random, _: bool) -> str:
    if draw.random() < 0.25:
        return _fill_random_format(draw, IPV6_FORMATS)
    return ".".join(
        str(draw.randrange(draw.choice((10, 256, 256, 256)))) for _ in range(4)
    )


def _random_card_number(draw: random.Random, _: bool) -> str:
    """Generate a card number. Some 16-digit numbers fail the Luhn check to simulate typos."""
    group_sizes = draw.choice([(4, 4, 4, 4)] * 4 + [(4, 6, 5), (4, 6, 4)])
    payload = _fill_random_format(draw, ("N" + "#" * (sum(group_sizes) - 2),))
    is_mistyped = sum(group_sizes) == 16 and draw.random() < 0.25
    check_digits = [
        digit for digit in string.digits if passes_luhn(payload + digit) != is_mistyped
    ]
    digits = iter(payload + draw.choice(check_digits))
    groups = ["".join(next(digits) for _ in range(size)) for size in group_sizes]
    return draw.choice(("", "", " ", "-")).join(groups)


def _make_format_generator(
    *formats: str, after_cue: tuple[str, ...] = ()
) -> Callable[..., str]:
    """Return a function that generates random values in the given formats.

    ``after_cue`` formats are used only after a context word, as bare digits alone are not entities.
    """
    return lambda draw, has_context: _fill_random_format(
        draw, formats + after_cue * has_context
    )


_ENTITY_GENERATORS = {
    "email": _random_email,
    "ip": _random_ip,
    "card": _random_card_number,
    "phone": _make_format_generator(
        *PHONE_FORMATS, after_cue=("N#########", "N## ### ####") * 6
    ),
    "ssn": _make_format_generator("###-##-####", after_cue=("#########",)),
    "iban": _make_format_generator(*IBAN_FORMATS),
}
