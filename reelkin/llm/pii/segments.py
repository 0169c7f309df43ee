"""Candidate segment generation and segment-level feature extraction for PII detection."""

from collections.abc import Iterator
from enum import IntEnum

import numpy as np
import pyarrow as pa

from reelkin.llm.common import characters
from reelkin.llm.common.hashing import combine_hashes, hash_words
from reelkin.llm.common.ragged import Ragged, bounds_of

# Maximum entity length in tokens. A token is an alphanumeric run or any other non-space character.
MAX_TOKENS = 16
NUM_CONTEXT_WORDS = 4
# Number of feature keys per segment.
NUM_FEATURES = 14 + NUM_CONTEXT_WORDS
# Non-Latin scripts often omit spaces, so a change of script is also a token boundary.
_MAX_LATIN_CODE_POINT = 0x24F
_BLOCK_SIZE = 8_192
_PUNCTUATION = "@.-_+():/"


class GapType(IntEnum):
    """The separator between a token and the previous one. Entities never span a wide gap."""

    NONE = 0
    BLANK = 1
    WIDE = 2


class TokenClass(IntEnum):
    """Token classes other than ASCII punctuation, which uses its code point as its class."""

    EDGE = 128
    SYMBOL = 129
    WORD = 130
    NUMBER = 131
    MIXED = 132


class Tokens:
    """The tokens of a batch of texts, stored as parallel arrays."""

    def __init__(self, texts: pa.Array) -> None:
        code_points = characters.to_code_points(texts)
        codes = code_points.values
        is_digit = (codes >= ord("0")) & (codes <= ord("9"))
        script = (is_digit | characters.letters()[codes]) * (
            np.uint8(1) + (codes > _MAX_LATIN_CODE_POINT)
        )
        is_visible = ~np.isin(codes, characters.WHITE_SPACE)
        is_continuation = (script > 0) & (script == np.roll(script, 1))
        is_continuation[code_points.firsts] = False
        is_start = is_visible & ~is_continuation

        starts = np.flatnonzero(is_start)
        token_bounds = np.append(
            np.flatnonzero(is_start[is_visible]), np.count_nonzero(is_visible)
        )
        token_chars = Ragged(codes[is_visible], token_bounds)
        self.text = np.searchsorted(code_points.bounds, starts, side="right") - 1
        self.start = starts - code_points.bounds[self.text]
        self.end = self.start + token_chars.lengths

        gap_width = self.start - np.roll(self.end, 1)
        gap_width[self.text != np.roll(self.text, 1)] = -1
        is_space = (gap_width == 1) & (codes[starts - 1] == ord(" "))
        self.gap = np.select(
            [gap_width == 0, is_space], [GapType.NONE, GapType.BLANK], GapType.WIDE
        )

        self.digits = token_chars.sums(is_digit[is_visible])
        self.form = np.select(
            [
                self.digits == token_chars.lengths,
                self.digits > 0,
                script[starts] > 0,
                codes[starts] < 128,
            ],
            [TokenClass.NUMBER, TokenClass.MIXED, TokenClass.WORD, codes[starts]],
            TokenClass.SYMBOL,
        )
        self.shape = self.form + 256 * np.minimum(token_chars.lengths, 40) * (
            self.digits > 0
        )
        self.word = hash_words(token_chars)
        self.first = codes[starts]
        digit_chars = token_chars.where(is_digit[is_visible])
        self.numerals = Ragged(
            digit_chars.values.astype(np.int64) - ord("0"), digit_chars.bounds
        )

    def __len__(self) -> int:
        return len(self.start)


class CandidateSegments:
    """Token spans that could be an entity.

    A candidate contains a digit or ``@``, ends in a letter or digit, and has no two
    space-separated words in a row.
    """

    def __init__(self, tokens: Tokens) -> None:
        self.tokens = tokens
        digits = tokens.numerals.values
        is_even = np.arange(len(digits)) % 2 == 0
        doubled = 2 * digits - 9 * (digits > 4)
        # Luhn prefix sums, one for each parity (even, odd) of a number's exclusive end index.
        luhn_terms = (np.where(mask, doubled, digits) for mask in (is_even, ~is_even))
        self._luhn = np.stack(list(map(bounds_of, luhn_terms)))
        self._triggers = bounds_of((tokens.digits > 0) | (tokens.form == ord("@")))
        self._lettered = bounds_of(
            np.isin(tokens.form, [TokenClass.WORD, TokenClass.MIXED])
        )
        self._oversized = bounds_of(_exceeds_octet(tokens.numerals))
        # One bit per punctuation mark used in entities, plus one for all others. Bit 0 is a space.
        punct_masks = [
            *(tokens.form == ord(char) for char in _PUNCTUATION),
            tokens.form < TokenClass.WORD,
        ]
        self._marks = np.select(punct_masks, 2 << np.arange(len(punct_masks)))

    def by_length(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of equal-length candidates as (length, start indices, feature keys)."""
        tokens = self.tokens
        is_word = tokens.form == TokenClass.WORD
        in_prose = (tokens.gap == GapType.BLANK) & is_word & np.roll(is_word, 1)
        can_append = np.append((tokens.gap != GapType.WIDE) & ~in_prose, False)

        max_ends = np.minimum(np.arange(len(tokens)) + MAX_TOKENS, len(tokens))
        starts = np.flatnonzero(self._triggers[max_ends] > self._triggers[:-1])
        for offset in range(0, len(starts), _BLOCK_SIZE):
            yield from self._grow(starts[offset : offset + _BLOCK_SIZE], can_append)

    def _grow(self, starts: np.ndarray, can_append: np.ndarray) -> Iterator[tuple]:
        tokens = self.tokens
        shape = combine_hashes(tokens.shape[starts])
        form = combine_hashes(tokens.form[starts])
        punct_bits = self._marks[starts]
        for length in range(1, MAX_TOKENS + 1):
            is_candidate = self._triggers[starts + length] > self._triggers[starts]
            is_candidate &= tokens.form[starts + length - 1] >= TokenClass.WORD
            if is_candidate.any():
                patterns = (
                    shape[is_candidate],
                    form[is_candidate],
                    punct_bits[is_candidate],
                )
                yield length, starts[is_candidate], self._features(
                    starts[is_candidate], length, *patterns
                )
            can_extend = can_append[starts + length]
            starts = starts[can_extend]
            next_idx = starts + length
            gap = tokens.gap[starts + length]
            shape = combine_hashes(shape[can_extend], gap, tokens.shape[next_idx])
            form = combine_hashes(form[can_extend], gap, tokens.form[next_idx])
            punct_bits = punct_bits[can_extend] | self._marks[next_idx] | gap

    def _features(
        self,
        starts: np.ndarray,
        length: int,
        shape: np.ndarray,
        form: np.ndarray,
        punct_bits: np.ndarray,
    ) -> np.ndarray:
        tokens, ends = self.tokens, starts + length

        def segment_sum(prefix_sums: np.ndarray) -> np.ndarray:
            return prefix_sums[ends] - prefix_sums[starts]

        def get_or_default(
            values: np.ndarray, token_idx: np.ndarray, default: int
        ) -> np.ndarray:
            clipped_idx = np.clip(token_idx, 0, len(tokens) - 1)
            in_same_text = (clipped_idx == token_idx) & (
                tokens.text[clipped_idx] == tokens.text[starts]
            )
            return np.where(
                in_same_text, values[clipped_idx], values.dtype.type(default)
            )

        def get_context(
            token_idx: np.ndarray, gap_idx: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return get_or_default(
                tokens.form, token_idx, TokenClass.EDGE
            ), get_or_default(tokens.gap, gap_idx, GapType.WIDE)

        digit_start = tokens.numerals.bounds[starts]
        digit_end = tokens.numerals.bounds[ends]
        num_digits = np.minimum(digit_end - digit_start, 24)
        has_letters = segment_sum(self._lettered) > 0
        passes_luhn = (
            self._luhn[digit_end % 2, digit_end]
            - self._luhn[digit_end % 2, digit_start]
        ) % 10 == 0
        prefix = np.where(
            tokens.digits[starts] > 0, tokens.first[starts], tokens.form[starts]
        )
        boundary_forms = (tokens.form[starts], tokens.form[ends - 1])
        left = get_context(starts - 1, starts)
        right = get_context(ends, ends)
        features = [
            (np.zeros_like(starts),),
            (shape,),
            (form,),
            (form, segment_sum(self._oversized) > 0),
            (num_digits, has_letters, tokens.form[starts]),
            (num_digits, has_letters, passes_luhn),
            (num_digits, prefix),
            (punct_bits, has_letters),
            (punct_bits, np.full_like(starts, length)),
            (punct_bits, *boundary_forms, tokens.form[np.maximum(ends - 2, starts)]),
            left,
            right,
            (*left, *get_context(starts - 2, starts - 1)),
            (*right, *get_context(ends + 1, ends + 1)),
        ]
        keys = [
            combine_hashes(*parts, salt=salt) for salt, parts in enumerate(features, 1)
        ]
        context_keys = [
            combine_hashes(get_or_default(tokens.word, starts - offset, 0))
            for offset in range(1, NUM_CONTEXT_WORDS + 1)
        ]
        return np.column_stack([*keys, *context_keys])


def _exceeds_octet(digits: Ragged) -> np.ndarray:
    """Return whether each token has more than three digits, or a three-digit value above 255."""
    padded = np.append(digits.values, [0, 0, 0])
    starts = digits.bounds[:-1]
    value = 100 * padded[starts] + 10 * padded[starts + 1] + padded[starts + 2]
    return (digits.lengths > 3) | (digits.lengths == 3) & (value > 255)
