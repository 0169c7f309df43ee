"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from functools import cache

import numpy as np
import pyarrow as pa

from reelkin.llm.common import characters
from reelkin.llm.common.batches import to_struct_array
from reelkin.llm.common.hashing import combine_hashes, hash_words
from reelkin.llm.common.ragged import Ragged
from reelkin.operators.matrices import to_list_array

CHARACTER_KINDS = (
    "symbols",
    "letters",
    "capitals",
    "digits",
    "spaces",
    "breaks",
    "punctuation",
)
STATISTIC_NAMES = (
    *CHARACTER_KINDS,
    "log_words",
    "log_word_length",
    "word_length_spread",
    "short_words",
    "words_without_letters",
    "distinct_words",
    "word_concentration",
    "stuttered_words",
    "repeated_word_pairs",
    "repeated_lines",
)
RESULT_TYPE = "statistics array<double>, words array<int>"
SHORT_WORD, HASH_BITS = 3, 31
_PUNCTUATION = ".,;:?'\"()-’“”«»¿。，、"


def profile(texts: pa.Array) -> pa.StructArray:
    """Return each text's ``statistics``, in ``STATISTIC_NAMES`` order, and distinct word hashes."""
    code_points = characters.to_code_points(texts)
    char_kinds = _build_kind_table().take(code_points.values)
    char_ratios = [
        _safe_ratio(code_points.sums(char_kinds == kind), code_points.lengths)
        for kind in range(len(CHARACTER_KINDS))
    ]
    word_chars, bounds = code_points.runs(
        ~characters.is_ascii_space(code_points.values)
    )
    words = Ragged(_compute_word_hashes(word_chars), bounds)
    vocabulary, term_freqs = _value_counts(words)
    columns = [
        *char_ratios,
        *_word_statistics(word_chars, words, term_freqs),
        _duplicate_line_ratio(code_points),
    ]
    hashes = pa.ListArray.from_arrays(
        term_freqs.bounds.astype(np.int32), vocabulary.astype(np.int32)
    )
    return to_struct_array(
        statistics=to_list_array(np.column_stack(columns)), words=hashes
    )


def _word_statistics(
    word_chars: Ragged, words: Ragged, term_freqs: Ragged
) -> list[np.ndarray]:
    num_words = words.lengths
    word_lengths = word_chars.lengths
    mean_length = _safe_ratio(words.sums(word_lengths), num_words)
    variance = np.maximum(
        _safe_ratio(words.sums(word_lengths**2), num_words) - mean_length**2, 0
    )
    has_letter = word_chars.sums(characters.letters().take(word_chars.values)) > 0

    prev_words = np.roll(words.values, 1)
    prev_words[words.firsts] = -1
    _, bigram_freqs = _value_counts(
        Ragged(_truncate_hashes(combine_hashes(prev_words, words.values)), words.bounds)
    )
    return [
        np.log1p(num_words),
        np.log1p(mean_length),
        _safe_ratio(np.sqrt(variance), mean_length),
        _safe_ratio(words.sums((word_lengths <= SHORT_WORD) & has_letter), num_words),
        _safe_ratio(words.sums(~has_letter), num_words),
        _safe_ratio(term_freqs.lengths, num_words),
        _safe_ratio(
            term_freqs.sums(term_freqs.values * (term_freqs.values - 1)),
            num_words * (num_words - 1),
        ),
        _safe_ratio(words.sums(words.values == prev_words), num_words),
        _safe_ratio(num_words - bigram_freqs.lengths, num_words),
    ]


def _duplicate_line_ratio(code_points: Ragged) -> np.ndarray:
    line_chars, bounds = code_points.runs(code_points.values != ord("\n"))
    lines = Ragged(
        line_chars.to_binary().dictionary_encode().indices.to_numpy(), bounds
    )
    return _safe_ratio(lines.lengths - _value_counts(lines)[1].lengths, lines.lengths)


def _compute_word_hashes(word_chars: Ragged) -> np.ndarray:
    """Return a hash for each word, hashing each distinct word only once."""
    encoded = word_chars.to_binary().dictionary_encode()
    distinct_words = Ragged.from_binary(encoded.dictionary, word_chars.values.dtype)
    return _truncate_hashes(hash_words(distinct_words))[encoded.indices.to_numpy()]


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _value_counts(items: Ragged) -> tuple[np.ndarray, Ragged]:
    """Return the distinct values in each row and their counts."""
    keys, counts = np.unique(
        items.owners << HASH_BITS | items.values, return_counts=True
    )
    bounds = np.searchsorted(keys, np.arange(len(items) + 1) << HASH_BITS)
    return keys & ((1 << HASH_BITS) - 1), Ragged(counts, bounds)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


@cache
def _build_kind_table() -> np.ndarray:
    chars_by_kind = {
        "letters": characters.letters(),
        "capitals": characters.capitals(),
        "digits": characters.numbers(),
        "spaces": characters.WHITE_SPACE,
        "breaks": ord("\n"),
        "punctuation": [ord(char) for char in _PUNCTUATION],
    }
    table = np.full(
        characters.NUM_CODE_POINTS, CHARACTER_KINDS.index("symbols"), np.uint8
    )
    for kind, code_points in chars_by_kind.items():
        table[code_points] = CHARACTER_KINDS.index(kind)
    return table
