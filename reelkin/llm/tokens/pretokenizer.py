r"""Vectorized, regex-free pre-tokenization for byte-level BPE.

The output matches the standard split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's lookahead. A small
finite automaton over these classes detects pre-token boundaries. Each class defines a state
transition function, and because function composition is associative, a parallel prefix scan
computes the state after every character of a batch in a few array passes.
"""

from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa

from reelkin.llm.common import characters
from reelkin.llm.common.ragged import Ragged

# Contraction suffixes that form a separate pre-token with the preceding apostrophe.
SHORT_CONTRACTIONS = ("s", "t", "m", "d")
LONG_CONTRACTIONS = ("re", "ve", "ll")


class CharClass(IntEnum):
    """Character classes used as the automaton's input symbols."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    SPACE = 3  # whitespace followed by more whitespace or the end of the text
    LAST_SPACE = 4  # whitespace other than U+0020, followed by non-whitespace
    LAST_BLANK = 5  # a space (U+0020) that prefixes the next pre-token
    SHORT_QUOTE = 6  # an apostrophe before a one-letter contraction
    LONG_QUOTE = 7  # an apostrophe before a two-letter contraction


class State(IntEnum):
    """Automaton states, named for what the current pre-token can still consume."""

    NOTHING = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    SPACES = 4
    ANY_RUN = 5
    ONE_LETTER = 6
    TWO_LETTERS = 7


_RUN_STATES = {
    CharClass.OTHER: State.OTHERS,
    CharClass.LETTER: State.LETTERS,
    CharClass.NUMBER: State.NUMBERS,
}
_CONTRACTION_STATES = {
    CharClass.SHORT_QUOTE: State.ONE_LETTER,
    CharClass.LONG_QUOTE: State.TWO_LETTERS,
}
_CONTRACTION_TRANSITIONS = {
    State.TWO_LETTERS: State.ONE_LETTER,
    State.ONE_LETTER: State.NOTHING,
}


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of all pre-tokens and each text's offsets into it."""
    text_bytes = Ragged.from_binary(texts)
    code_points = characters.to_code_points(texts)
    is_start = _get_automaton().starts(_classify(code_points), code_points.firsts)
    char_offsets = np.flatnonzero((text_bytes.values & 0xC0) != 0x80)
    starts = char_offsets[is_start]
    pre_tokens = Ragged(text_bytes.values, np.append(starts, len(text_bytes.values)))
    return pre_tokens.to_binary(), np.searchsorted(starts, text_bytes.bounds)


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether the character starts a pre-token."""
    if char_class == CharClass.LETTER and state in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state], False
    if char_class in _CONTRACTION_STATES:
        continues_run = state in (State.OTHERS, State.ANY_RUN)
        return (
            (State.OTHERS, False)
            if continues_run
            else (_CONTRACTION_STATES[char_class], True)
        )
    if char_class in _RUN_STATES:
        return _RUN_STATES[char_class], state not in (
            _RUN_STATES[char_class],
            State.ANY_RUN,
        )
    if char_class == CharClass.SPACE:
        return State.SPACES, state != State.SPACES
    return (
        State.ANY_RUN if char_class == CharClass.LAST_BLANK else State.NOTHING
    ), True


class _Automaton:
    """Precomputed lookup tables for the transition functions and all their compositions."""

    def __init__(self) -> None:
        transitions = [
            tuple(_transition(state, char_class)[0] for state in State)
            for char_class in CharClass
        ]
        # The state after a text's first character is independent of the previous text.
        initial_transitions = [
            (transition[State.NOTHING],) * len(State) for transition in transitions
        ]

        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        closure = {*transitions, *initial_transitions}
        while (
            new_functions := {compose(f, g) for f in closure for g in closure} - closure
        ):
            closure |= new_functions
        functions = sorted(closure)
        function_ids = {function: index for index, function in enumerate(functions)}

        self.of_kind = np.array(
            [function_ids[transition] for transition in transitions], np.uint16
        )
        self.of_first_kind = np.array(
            [function_ids[transition] for transition in initial_transitions], np.uint16
        )
        compositions = [
            [function_ids[compose(f, g)] for g in functions] for f in functions
        ]
        self.products = np.array(compositions, np.uint16)
        self.is_constant = np.array([len(set(function)) == 1 for function in functions])
        self.outcome = np.array([function[0] for function in functions], np.uint8)
        self.opens = np.array(
            [
                [_transition(state, char_class)[1] for char_class in CharClass]
                for state in State
            ]
        )

    def starts(self, char_classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the characters that start a pre-token."""
        scan = self.of_kind.take(char_classes)
        scan[text_starts] = self.of_first_kind[char_classes[text_starts]]
        # Each pass doubles the trailing window of transitions composed into an entry. Once an
        # entry is a constant function, earlier characters cannot change it.
        scan[1:] = self.products.take(scan[:-1] * len(self.products) + scan[1:])
        pending = np.flatnonzero(~self.is_constant.take(scan))
        stride = 2
        while len(pending):
            scan[pending] = self.products.take(
                scan[pending - stride] * len(self.products) + scan[pending]
            )
            pending = pending[~self.is_constant[scan[pending]]]
            stride = 2 * stride

        prev_states = np.roll(self.outcome.take(scan), 1)
        prev_states[text_starts] = State.NOTHING
        return self.opens.take(prev_states * len(CharClass) + char_classes)


def _classify(code_points: Ragged) -> np.ndarray:
    char_classes = _build_char_class_table().take(code_points.values)
    is_last_space = (char_classes == CharClass.SPACE) & (
        np.roll(char_classes, -1) != CharClass.SPACE
    )
    is_last_space[code_points.lasts] = False
    last_spaces = np.flatnonzero(is_last_space)
    char_classes[last_spaces] = np.where(
        code_points.values[last_spaces] == ord(" "),
        CharClass.LAST_BLANK,
        CharClass.LAST_SPACE,
    )

    apostrophes = np.flatnonzero(code_points.values == ord("'"))
    remaining_chars = (
        code_points.bounds[
            np.searchsorted(code_points.bounds, apostrophes, side="right")
        ]
        - apostrophes
        - 1
    )
    for suffix in (*SHORT_CONTRACTIONS, *LONG_CONTRACTIONS):
        matches = apostrophes[remaining_chars >= len(suffix)]
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[code_points.values[matches + offset] == ord(letter)]
        char_classes[matches] = (
            CharClass.SHORT_QUOTE if len(suffix) == 1 else CharClass.LONG_QUOTE
        )
    return char_classes


@cache
def _get_automaton() -> _Automaton:
    return _Automaton()


@cache
def _build_char_class_table() -> np.ndarray:
    table = np.full(characters.NUM_CODE_POINTS, CharClass.OTHER, np.uint8)
    table[characters.letters()] = CharClass.LETTER
    table[characters.numbers()] = CharClass.NUMBER
    table[characters.WHITE_SPACE] = CharClass.SPACE
    return table
