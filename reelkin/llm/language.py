"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.common import characters
from reelkin.llm.common.batches import (
    as_column,
    iter_chunks,
    apply_in_chunks,
    to_struct_array,
    sanitize_text,
)
from reelkin.llm.common.ragged import Ragged
from reelkin.storage.scratch import materialize
from reelkin.storage.shipping import ship_library

UNDETERMINED = "und"
# Size limit for the model matrix, which is broadcast to the executors.
MAX_MODEL_BYTES = 256 << 20
# A task flushes its partial counts whenever their memory usage exceeds this threshold.
TASK_COUNT_BYTES = 128 << 20

_SPACE = np.uint32(ord(" "))
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 17

    @property
    def buckets(self) -> int:
        """The number of buckets, and the index of an extra sentinel bucket for invalid n-grams."""
        return 1 << self.bits

    def normalise(self, texts: pa.Array) -> Ragged:
        """Lowercase and space-pad each text, then collapse each run of non-letters to one space."""
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts).cast(pa.string()), "", " "
        )
        code_points = characters.to_code_points(padded)
        is_letter = characters.letters().take(code_points.values)
        keep_mask = is_letter.copy()
        keep_mask[1:] |= is_letter[:-1]
        keep_mask[code_points.firsts] = True
        return Ragged(
            np.where(is_letter, code_points.values, _SPACE), code_points.bounds
        ).where(keep_mask)

    def hashed(self, normalised: Ragged) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the bucket ID of the n-gram starting at each character."""
        hashes = np.zeros(len(normalised.values), np.uint32)
        out_of_bounds = np.zeros(len(hashes), bool)
        for offset in range(min(self.longest, len(hashes))):
            end = len(hashes) - offset
            hashes[:end] = (hashes[:end] ^ normalised.values[offset:]) * _MULTIPLIER
            bucket_ids = (hashes >> (32 - self.bits)).astype(np.intp)
            bucket_ids[out_of_bounds] = self.buckets
            yield bucket_ids
            out_of_bounds[np.maximum(normalised.lasts - offset, normalised.firsts)] = (
                True
            )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with sorted language names, log priors and per-bucket log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hasher: NgramHasher

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its posterior probability."""
        normalised = self.hasher.normalise(texts)
        # The bucket IDs and text bounds form a sparse count matrix; multiply it by the model.
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        for bucket_ids in self.hasher.hashed(normalised):
            for log_likelihood, log_probs in zip(
                log_likelihoods, self.log_probabilities
            ):
                log_likelihood += normalised.sums(
                    log_probs.take(bucket_ids), np.float64
                )

        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = normalised.lengths > 1
            log_joint = (log_likelihoods + self.log_priors[:, None])[:, has_letter]
            lang_ids[has_letter] = log_joint.argmax(axis=0)
            scores[has_letter] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        return to_struct_array(
            lang=pa.array([*self.languages, UNDETERMINED]).take(lang_ids), score=scores
        )


def fit_language_model(
    documents: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
    text: Column | str = "text",
    language: Column | str = "lang",
) -> LanguageModel:
    """Fit a model on all labelled documents that contain a letter, including duplicates.

    Each task pre-aggregates its n-gram counts, so shuffle and model size are bounded by languages
    times buckets, regardless of corpus size or language skew.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last bucket holds the document count.
        counts = defaultdict(lambda: np.zeros(hasher.buckets + 1, np.int64))
        for chunk in iter_chunks(batches):
            for lang in pc.unique(chunk["lang"]):
                normalised = hasher.normalise(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang))
                )
                lang_counts = counts[lang.as_py()]
                for bucket_ids in hasher.hashed(normalised):
                    lang_counts[:-1] += np.bincount(
                        bucket_ids, minlength=len(lang_counts)
                    )[:-1]
                lang_counts[-1] += np.count_nonzero(normalised.lengths > 1)
                if len(counts) * lang_counts.nbytes > TASK_COUNT_BYTES:
                    yield from _flush_counts(counts)
        yield from _flush_counts(counts)

    ship_library(documents.sparkSession)
    labelled_df = documents.select(
        sanitize_text(text).alias("text"),
        as_column(language).cast("string").alias("lang"),
    ).where(F.col("lang").isNotNull())
    partial_counts_df = labelled_df.mapInArrow(
        count_ngrams, "lang string, bucket bigint, n bigint"
    )
    totals_df = materialize(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )

    max_languages = MAX_MODEL_BYTES // (4 * hasher.buckets)
    lang_rows = (
        totals_df.where(F.col("bucket") == hasher.buckets)
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_rows) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages do not fit a model; use fewer buckets"
        )
    languages = sorted(row.lang for row in lang_rows)

    table = totals_df.where(F.col("lang").isin(languages)).toArrow()
    counts = np.zeros((len(languages), hasher.buckets + 1))
    lang_ids = pc.index_in(table["lang"], pa.array(languages, table["lang"].type))
    counts[lang_ids.to_numpy(), table["bucket"].to_numpy()] = table["n"].to_numpy()
    doc_counts = counts[:, -1]
    smoothed = counts[:, :-1] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, :-1] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities, hasher
    )


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    text: Column | str = "text",
    output: str = "language",
) -> DataFrame:
    """Add a struct column with each full text's ``lang`` and its posterior probability ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
    had no labelled training documents. Ties are broken by language name. Rows are scored
    independently, including duplicates. Overwrites ``output`` and preserves all other columns.
    """
    prediction_col = apply_in_chunks(
        documents, model.predict, "lang string, score double", sanitize_text(text)
    )
    return documents.withColumn(output, prediction_col)


def _flush_counts(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Drain ``counts``, yielding one record batch of non-zero buckets per language."""
    while counts:
        lang, lang_counts = counts.popitem()
        bucket_ids = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(bucket_ids)),
                "bucket": bucket_ids,
                "n": lang_counts[bucket_ids],
            }
        )
