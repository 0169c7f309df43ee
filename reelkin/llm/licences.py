"""Detection of licence names and notices using a positional index of their rarest words.

The first pass over the corpus computes the inverse document frequency (IDF) of each template word.
Each key phrase is then indexed by its highest-IDF word (the anchor), along with that word's offset
in the template. The second pass looks up the anchors in each document, keeps the candidates where
all of a template's postings agree on the start position, and verifies the key phrases there.
A match must contain every key phrase, so looking up only the anchors causes no false negatives.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.common.batches import (
    iter_chunks,
    apply_in_chunks,
    to_struct_array,
    sanitize_text,
)
from reelkin.llm.common.ragged import Ragged
from reelkin.llm.licence_templates import TEMPLATES, Template
from reelkin.storage.shipping import ship_library

RESULT_TYPE = (
    "n_words bigint, matches array<struct<"
    "template: int, label: string, start: bigint, end: bigint, score: double>>"
)
_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
    }
)
# Positions are encoded as text index * stride + word offset, so no match can span two texts.
_TEXT_STRIDE = 1 << 32


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.6,
    slack: int = 4,
    text: Column | str = "text",
    output: str = "licences",
) -> DataFrame:
    """Add a struct column with each text's ``n_words`` and licence ``matches``, sorted by start.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    match has a ``template`` index, ``label``, ``start`` and ``end`` (zero-based word offsets) and
    ``score``: the IDF-weighted fraction of template words found within ``slack`` words of their
    expected position. Null and empty texts have no words and no matches. Rows are scanned
    independently, including duplicates. Overwrites ``output`` and preserves all other columns.
    """
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    idf = inverse_document_frequencies(documents, vocabulary, text)
    index = LicenceIndex(templates, idf, min_score, slack)
    licences_col = apply_in_chunks(
        documents, index.scan, RESULT_TYPE, sanitize_text(text)
    )
    return documents.withColumn(output, licences_col)


def inverse_document_frequencies(
    documents: DataFrame, vocabulary: Sequence[bytes], text: Column | str = "text"
) -> dict[bytes, float]:
    """Compute each word's smoothed IDF over all documents, collecting only one count per word."""
    vocab_size = len(vocabulary)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last word holds the total document count.
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for chunk in iter_chunks(batches):
            occurrences = _Occurrences(chunk["text"], vocabulary)
            doc_word_keys = np.unique(
                occurrences.places // _TEXT_STRIDE * vocab_size + occurrences.words
            )
            doc_freqs[:vocab_size] += np.bincount(
                doc_word_keys % max(vocab_size, 1), minlength=vocab_size
            )
            doc_freqs[vocab_size] += len(chunk)
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "holders": doc_freqs})

    ship_library(documents.sparkSession)
    texts_df = documents.select(sanitize_text(text).alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        count_documents, "word bigint, holders bigint"
    )
    counts = defaultdict(
        int, partial_counts_df.groupBy("word").agg(F.sum("holders")).collect()
    )
    return {
        word: 1 + float(np.log((1 + counts[vocab_size]) / (1 + counts[word_id])))
        for word_id, word in enumerate(vocabulary)
    }


@dataclass(frozen=True)
class _Posting:
    """The template offsets of a key phrase's words and of its anchor (the rarest word)."""

    offsets: range
    anchor: int


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template encoded as word IDs, with postings sorted by descending anchor IDF."""

    number: int
    label: str
    words: list[int]
    weights: list[float]
    postings: list[_Posting]


class _Occurrences:
    """Positional index of the vocabulary words in a chunk of texts."""

    def __init__(self, texts: pa.Array, vocabulary: Sequence[bytes]) -> None:
        words, bounds = _split(texts)
        word_ids = (
            pc.index_in(words, pa.array(vocabulary, pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        hit_indices = np.flatnonzero(word_ids >= 0)
        text_indices = np.searchsorted(bounds, hit_indices, side="right") - 1
        sort_order = np.argsort(word_ids[hit_indices], kind="stable")
        self.word_counts = np.diff(bounds)
        self.words = word_ids[hit_indices][sort_order]
        self.places = (
            text_indices * _TEXT_STRIDE + hit_indices - bounds[text_indices]
        )[sort_order]
        self._bounds = np.searchsorted(self.words, np.arange(len(vocabulary) + 1))

    def of(self, word_id: int) -> np.ndarray:
        """Return the word's encoded positions in ascending order."""
        return self.places[self._bounds[word_id] : self._bounds[word_id + 1]]


class LicenceIndex:
    """Inverted index of templates, keyed by the highest-IDF word in their key phrases."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: Mapping[bytes, float],
        min_score: float,
        slack: int,
    ) -> None:
        self.vocabulary = list(idf)
        self.min_score = min_score
        self.slack = slack
        self.entries: dict[int, list[_IndexedTemplate]] = defaultdict(list)
        word_to_id = {word: word_id for word_id, word in enumerate(self.vocabulary)}
        for template_id, template in enumerate(templates):
            words, phrases = _parse_template(template)
            weights = [idf[word] for word in words]
            postings = [
                _Posting(span, max(span, key=weights.__getitem__)) for span in phrases
            ]
            postings.sort(key=lambda posting: -weights[posting.anchor])
            entry = _IndexedTemplate(
                template_id,
                template.label,
                [word_to_id[w] for w in words],
                weights,
                postings,
            )
            self.entries[entry.words[postings[0].anchor]].append(entry)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count and licence matches for each text."""
        occurrences = _Occurrences(texts, self.vocabulary)
        matches = [[] for _ in range(len(texts))]
        for anchor_word_id, entries in self.entries.items():
            for entry in entries if len(occurrences.of(anchor_word_id)) else ():
                for position, score in self._matches(entry, occurrences):
                    text_idx, word_offset = divmod(position, _TEXT_STRIDE)
                    start = word_offset - entry.postings[0].anchor
                    end = min(
                        start + len(entry.words), occurrences.word_counts[text_idx]
                    )
                    matches[text_idx].append(
                        (entry.number, entry.label, max(start, 0), end, score)
                    )
        sorted_matches = [
            sorted(text_matches, key=lambda match: (match[2], match[0]))
            for text_matches in matches
        ]
        return to_struct_array(
            n_words=occurrences.word_counts,
            matches=pa.array(sorted_matches, pa.list_(_MATCH_TYPE)),
        )

    def _matches(
        self, entry: _IndexedTemplate, occurrences: _Occurrences
    ) -> Iterator[tuple[int, float]]:
        """Return the position of the rarest anchor and the score for each match of a template."""
        rarest_posting, *other_postings = entry.postings

        def get_candidate_starts(offset: int) -> np.ndarray:
            return occurrences.of(entry.words[offset]) - offset

        def filter_exact_matches(posting: _Posting, starts: np.ndarray) -> np.ndarray:
            for offset in posting.offsets:
                starts = starts[
                    _has_nearby_position(starts, get_candidate_starts(offset), 0)
                ]
            return starts

        starts = get_candidate_starts(rarest_posting.anchor)
        for posting in other_postings:
            starts = starts[
                _has_nearby_position(
                    starts, get_candidate_starts(posting.anchor), self.slack
                )
            ]
        starts = filter_exact_matches(rarest_posting, starts)
        if not len(starts):
            return iter(())
        for posting in other_postings:
            starts = starts[
                _has_nearby_position(
                    starts,
                    filter_exact_matches(posting, get_candidate_starts(posting.anchor)),
                    self.slack,
                )
            ]

        missing_weight = sum(
            weight
            * ~_has_nearby_position(starts, get_candidate_starts(offset), self.slack)
            for offset, weight in enumerate(entry.weights)
        )
        scores = 1 - missing_weight / sum(entry.weights)
        is_match = scores >= self.min_score
        return zip(
            (starts[is_match] + rarest_posting.anchor).tolist(),
            scores[is_match].tolist(),
        )


def _has_nearby_position(
    targets: np.ndarray, positions: np.ndarray, slack: int
) -> np.ndarray:
    """Return a mask of the targets within ``slack`` of any of the sorted ``positions``."""
    return positions.searchsorted(targets + slack, "right") > positions.searchsorted(
        targets - slack
    )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat array of words and each text's bounds within it."""
    text_bytes = Ragged.from_binary(pc.ascii_lower(texts))
    byte_values = text_bytes.values
    is_digit = (byte_values >= ord("0")) & (byte_values <= ord("9"))
    is_letter = (byte_values >= ord("a")) & (byte_values <= ord("z"))
    words, bounds = text_bytes.runs(is_digit | is_letter | (byte_values >= 0x80))
    return words.to_binary(), bounds


def _tokenize(text: str) -> list[bytes]:
    return _split(pa.array([text]))[0].to_pylist()


def _parse_template(template: Template) -> tuple[list[bytes], list[range]]:
    """Return a template's words and the offset range of each key phrase."""
    words, phrases = [], []
    for part_idx, part in enumerate(re.split("[{}]", template.text)):
        start = len(words)
        words += _tokenize(part)
        if part_idx % 2 and len(words) > start:
            phrases.append(range(start, len(words)))
    if not phrases:
        raise ValueError(
            f"The template for {template.label} has no key phrase in braces"
        )
    return words, phrases
