"""Token counting under a unigram model, without materializing the tokens.

The best segmentation of a word's prefix does not depend on what follows it, so the distinct
pre-tokens are inserted into a trie. Each node's forward (Viterbi) score is computed once from its
ancestors and shared by all words with that prefix, and a pre-token's terminal node stores its token
count. Each chunk's trie is built level by level, so a whole level is scored in one vectorized step.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from reelkin.llm.common.batches import apply_in_chunks, to_struct_array, sanitize_text
from reelkin.llm.common.characters import to_code_points
from reelkin.llm.common.ragged import Ragged
from reelkin.llm.tokens.vocabularies import read_vocabulary

RESULT_TYPE = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
# Beyond this depth, a level needs at least this many pre-tokens. The rest are scored one at a time.
TRIE_DEPTH, NARROWEST_LEVEL = 32, 64
# SentencePiece's space marker, and its penalty for an unknown piece relative to the rarest piece.
BLANK_MARK, UNKNOWN_PENALTY = "▁", 10.0
_CODE_POINT_BITS = 21
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = [0x80, 0x800, 0x10000]


@dataclass(frozen=True)
class UnigramModel:
    """The log-probability of each piece, with space markers replaced by literal spaces."""

    scores: dict[str, float]
    # If true, an out-of-vocabulary character counts as one token per UTF-8 byte, otherwise as one.
    byte_fallback: bool = True
    normalizer: SentencePieceProcessor | None = None

    @classmethod
    def from_file(cls, path: str) -> "UnigramModel":
        """Load a SentencePiece model.

        BPE-trained models score their pieces with integer ranks rather than probabilities. In that
        case, pieces are assigned probabilities by Zipf's law, in id order.
        """
        model = SentencePieceProcessor(model_proto=read_vocabulary(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            frequencies = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(frequencies / frequencies.sum())
        pieces = [model.id_to_piece(i).replace(BLANK_MARK, " ") for i in ids]
        has_byte_fallback = any(map(model.is_byte, range(len(model))))
        return cls(dict(zip(pieces, scores.tolist())), has_byte_fallback, model)


class SuffixIndex:
    """Index of all piece suffixes, which lets a backward search stop at the first lookup miss.

    A suffix that is not itself a piece has a score of negative infinity.
    """

    def __init__(self, model: UnigramModel) -> None:
        proper_suffixes = (
            piece[start:] for piece in model.scores for start in range(1, len(piece))
        )
        self.score_of = dict.fromkeys(proper_suffixes, -math.inf) | model.scores
        self.scores = np.array(list(self.score_of.values()))
        self.unknown_score = min(model.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.empty = len(self.score_of)
        suffix_ids = {
            suffix: index for index, suffix in enumerate([*self.score_of, ""])
        }
        edge_keys = [
            suffix_ids[suffix[1:]] << _CODE_POINT_BITS | ord(suffix[0])
            for suffix in self.score_of
        ]
        self._steps = pd.Index(edge_keys, dtype=np.int64)
        self._wider_from = _UTF8_WIDTH_THRESHOLDS if model.byte_fallback else []

    def preceded_by(
        self, suffix_ids: np.ndarray, code_points: np.ndarray
    ) -> np.ndarray:
        """Return the id of each suffix with a character prepended, or -1 if it is not indexed."""
        return self._steps.get_indexer(suffix_ids << _CODE_POINT_BITS | code_points)

    def unknown_tokens(self, code_points: np.ndarray) -> np.ndarray:
        """Return the number of tokens each character needs if it is out of vocabulary."""
        return 1 + np.searchsorted(self._wider_from, code_points, side="right")


class PrefixTrie:
    """Trie of pre-tokens that stores a forward score and token count for each node.

    Node 0 is the empty prefix, and ``terminals`` holds the node at which each pre-token ends.
    """

    def __init__(self, pre_tokens: pa.Array, suffix_index: SuffixIndex) -> None:
        words = to_code_points(pre_tokens)
        self._endings = suffix_index
        self._points = words.values
        # For each character, the node of the preceding prefix.
        self._parents = np.zeros(len(words.values), np.int64)
        self.scores = np.zeros(len(words.values) + 1)
        self.counts = np.zeros(len(words.values) + 1, np.int64)
        self.terminals = np.zeros(len(words), np.int64)
        self.size = 1

        lengths, depth = words.lengths, 0
        active_words = np.flatnonzero(lengths)
        while len(active_words) >= (1 if depth < TRIE_DEPTH else NARROWEST_LEVEL):
            self._add_level(active_words, words.bounds[active_words] + depth, depth + 1)
            depth += 1
            active_words = active_words[lengths[active_words] > depth]
        for word in active_words:
            path = [*self._parents[words.bounds[word] :][:depth], self.terminals[word]]
            code_points = words.values[words.bounds[word] : words.bounds[word + 1]]
            self.terminals[word] = self._add_tail(
                pre_tokens[word].as_py(), code_points, path
            )

    def _add_level(self, words: np.ndarray, positions: np.ndarray, depth: int) -> None:
        """Extend each word by its character at ``positions``, adding a node per distinct prefix."""
        parents = self._parents[positions] = self.terminals[words]
        children, edges = pd.factorize(
            parents << _CODE_POINT_BITS | self._points[positions]
        )
        ends = np.empty(len(edges), np.int64)
        ends[children] = positions
        level = slice(self.size, self.size + len(edges))
        self.scores[level], self.counts[level] = self._forward(ends, depth)
        self.terminals[words], self.size = level.start + children, level.stop

    def _forward(self, ends: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Score the prefixes ending at ``ends``, breaking ties by the longest final piece."""
        suffix_index = self._endings
        parents = self._parents[ends]
        best_scores = self.scores[parents] + suffix_index.unknown_score
        counts = self.counts[parents] + suffix_index.unknown_tokens(self._points[ends])
        nodes = np.arange(len(ends))
        suffix_ids = np.full(len(ends), suffix_index.empty)
        for lookback in range(depth):
            suffix_ids = suffix_index.preceded_by(
                suffix_ids, self._points[ends[nodes] - lookback]
            )
            nodes = nodes[suffix_ids >= 0]
            suffix_ids = suffix_ids[suffix_ids >= 0]
            if not len(nodes):
                break
            ancestors = self._parents[ends[nodes] - lookback]
            scores = self.scores[ancestors] + suffix_index.scores[suffix_ids]
            to_update = np.flatnonzero(scores >= best_scores[nodes])
            best_scores[nodes[to_update]], counts[nodes[to_update]] = (
                scores[to_update],
                self.counts[ancestors[to_update]] + 1,
            )
        return best_scores, counts

    def _add_tail(self, word: str, code_points: np.ndarray, path: list[int]) -> int:
        """Score the rest of a long word beyond ``path``, adding only its terminal node."""
        suffix_index = self._endings
        scores = self.scores[path].tolist()
        counts = self.counts[path].tolist()
        fallback_counts = suffix_index.unknown_tokens(code_points).tolist()
        for end in range(len(path), len(word) + 1):
            best_score = scores[-1] + suffix_index.unknown_score
            count = counts[-1] + fallback_counts[end - 1]
            for start in range(end - 1, -1, -1):
                score = suffix_index.score_of.get(word[start:end])
                if score is None:
                    break
                if scores[start] + score >= best_score:
                    best_score = scores[start] + score
                    count = counts[start] + 1
            scores.append(best_score)
            counts.append(count)
        self.scores[self.size], self.counts[self.size] = scores[-1], counts[-1]
        self.size += 1
        return self.size - 1


class TokenCounter:
    """Counts tokens in chunks of texts. No results are cached between chunks."""

    def __init__(self, model: UnigramModel) -> None:
        self.model = model

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the pre-token count, token count and log-probability of each text."""
        pre_tokens, offsets = self._split(self._normalise(texts))
        encoded = pre_tokens.dictionary_encode()
        trie = PrefixTrie(encoded.dictionary.cast(pa.string()), self._endings)
        terminals = Ragged(trie.terminals[encoded.indices.to_numpy()], offsets)
        return to_struct_array(
            n_pre_tokens=terminals.lengths,
            n_tokens=terminals.sums(trie.counts[terminals.values]),
            log_probability=terminals.sums(trie.scores[terminals.values], np.float64),
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if self.model.normalizer is None:
            return texts
        normalized = [
            self.model.normalizer.normalize(text) for text in texts.to_pylist()
        ]
        return pc.replace_substring(pa.array(normalized, pa.string()), BLANK_MARK, " ")

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries that no piece spans, leaving the segmentation unchanged."""
        text_bytes = Ragged.from_binary(texts)
        byte_pairs = (
            np.roll(text_bytes.values, 1).astype(np.uint16) << 8 | text_bytes.values
        )
        is_start = self._separable.take(byte_pairs)
        is_start[text_bytes.firsts] = True
        starts = np.flatnonzero(is_start)
        pre_tokens = Ragged(
            text_bytes.values, np.append(starts, len(text_bytes.values))
        )
        return pre_tokens.to_binary(), np.searchsorted(starts, text_bytes.bounds)

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of whether a text can be split between two adjacent bytes."""
        table = np.ones((256, 256), bool)
        table[:, 0x80:0xC0] = False
        for piece in map(str.encode, self.model.scores):
            for pair in zip(piece, piece[1:]):
                table[pair] = False
        return table

    @cached_property
    def _endings(self) -> SuffixIndex:
        return SuffixIndex(self.model)


def count_tokens(
    documents: DataFrame,
    model: UnigramModel,
    text: Column | str = "text",
    output: str = "counts",
) -> DataFrame:
    """Add a struct of each text's total ``n_pre_tokens``, ``n_tokens`` and ``log_probability``.

    Uses the most likely segmentation, breaking ties by the longest final piece. All three fields
    are 0 for a null or empty text. Rows are counted independently, including duplicates, and other
    columns pass through. An existing ``output`` column is replaced.
    """
    counts = apply_in_chunks(
        documents, TokenCounter(model).count, RESULT_TYPE, sanitize_text(text)
    )
    return documents.withColumn(output, counts)
