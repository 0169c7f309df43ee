"""A positive-unlabelled (PU) quality classifier trained on trusted documents and web text.

It uses two groups of features: how far a text's statistics fall outside the trusted documents'
range, and the presence of words that are significantly more or less common in trusted documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm import text_statistics
from reelkin.llm.common.batches import as_column, apply_in_chunks, sanitize_text
from reelkin.llm.unlabelled_learning import estimate_prior, minimise_risk, probabilities
from reelkin.operators.joins import lookup_join
from reelkin.operators.matrices import to_matrix
from reelkin.storage.scratch import materialize_with_metrics

SAMPLE_SIZE = 10_000
# Maximum number of word features, and the minimum z-score for the difference in a word's document
# frequency between the two samples.
TELLING_WORDS, STANDARD_ERRORS = 256, 5.0
# Prevents a statistic with low variance among the trusted documents from amplifying noise.
MIN_FEATURE_SCALE = 0.02

_ROLES = ("trusted", "unlabelled")


@dataclass(frozen=True)
class Features:
    """The reference range of each statistic in trusted documents, and the discriminative words."""

    low: np.ndarray
    high: np.ndarray
    words: list[int]

    @property
    def ceilings(self) -> np.ndarray:
        """Upper bounds on the weights, so an out-of-range statistic can never raise a score."""
        return np.repeat([np.inf, 0, np.inf], [1, 2 * len(self.low), len(self.words)])

    def of(self, profiles: pa.StructArray) -> np.ndarray:
        """Build the feature matrix: intercept, log-scaled range deviations and word indicators."""
        statistics = to_matrix(profiles.field("statistics"))
        words = profiles.field("words")
        scale = np.maximum(self.high - self.low, MIN_FEATURE_SCALE)
        deviations = np.hstack(
            [(statistics - self.high) / scale, (self.low - statistics) / scale]
        )

        # Out-of-vocabulary words map to the last column.
        has_word = np.zeros((len(profiles), len(self.words) + 1), bool)
        word_idx = pc.index_in(
            words.flatten(), pa.array(self.words, pa.int32())
        ).fill_null(-1)
        has_word[pc.list_parent_indices(words).to_numpy(), word_idx.to_numpy()] = True
        parts = [
            np.ones((len(profiles), 1)),
            np.log1p(np.maximum(deviations, 0)),
            has_word[:, :-1],
        ]
        return np.hstack(parts, dtype=np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A logistic model and its class prior, the fraction of unlabelled documents that are good."""

    features: Features
    weights: np.ndarray
    prior: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        profiles = text_statistics.profile(texts)
        has_words = pc.list_value_length(profiles.field("words")).to_numpy() > 0
        return pa.array(self.probabilities(profiles) * has_words)

    def probabilities(self, profiles: pa.StructArray) -> np.ndarray:
        """Return the probability that each profile belongs to a high-quality text."""
        return probabilities(self.features.of(profiles), self.weights)


def fit_quality_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    prior: float | None = None,
    text: Column | str = "text",
    doc_id: Column | str = "doc_id",
) -> QualityModel:
    """Fit a model with the single-column ``trusted_ids`` as positives against all documents.

    Training uses at most ``sample_size`` trusted and ``sample_size`` unlabelled documents, sampled
    by hash from the whole table and deduplicated by text. ``prior`` is estimated unless given.
    Null, duplicate and unknown trusted ids are ignored. If there are no trusted documents to train
    on, the model scores every non-blank text 0.5.
    """
    corpus = documents.select(
        as_column(doc_id).alias("id"), as_column(text).alias("text")
    )
    sample = _sample_by_role(corpus, trusted_ids, sample_size)
    profile = apply_in_chunks(
        sample,
        text_statistics.profile,
        text_statistics.RESULT_TYPE,
        sanitize_text("text"),
    )
    profiles_df, role_counts = materialize_with_metrics(
        sample.withColumn("profile", profile)
        .groupBy(F.xxhash64("text").alias("digest"))
        .agg(*(F.max(name).alias(name) for name in ("draw", *_ROLES, "profile"))),
        **{role: F.count_if(role) for role in _ROLES},
    )
    if not all(role_counts.values()):
        features = Features(
            *np.zeros((2, len(text_statistics.STATISTIC_NAMES))), words=[]
        )
        return QualityModel(features, np.zeros(len(features.ceilings)), 0.5)

    # Select word features only for differences that the statistics alone do not explain.
    sample_keys, profiles = _collect_profiles(profiles_df, sample_size, words=[])
    stats_model = fit_to_profiles(*profiles, [], prior)
    passing_keys = [
        keys[stats_model.probabilities(rows) >= 0.5]
        for keys, rows in zip(sample_keys, profiles)
    ]
    words = _select_discriminative_words(profiles_df, *passing_keys)
    if not words:
        return stats_model
    return fit_to_profiles(
        *_collect_profiles(profiles_df, sample_size, words)[1], words, prior
    )


def fit_to_profiles(
    trusted: pa.Array,
    unlabelled: pa.Array,
    words: list[int],
    prior: float | None = None,
) -> QualityModel:
    """Fit a model to both samples. Reference ranges are the trusted 5th to 95th percentiles."""
    quantiles = np.quantile(
        to_matrix(trusted.field("statistics")), [0.05, 0.95], axis=0
    )
    features = Features(*quantiles, words)
    x_trusted = features.of(trusted)
    x_unlabelled = features.of(unlabelled)
    prior = (
        estimate_prior(x_trusted, x_unlabelled, features.ceilings)
        if prior is None
        else prior
    )
    return QualityModel(
        features,
        minimise_risk(x_trusted, x_unlabelled, prior, features.ceilings),
        prior,
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text: Column | str = "text",
    output: str = "quality",
) -> DataFrame:
    """Add the probability, from 0 to 1, that each full text is of trusted quality.

    Null, empty and blank texts score 0. Rows are scored independently, so identical texts get the
    same score. Other columns pass through; an existing ``output`` column is replaced.
    """
    score_col = apply_in_chunks(documents, model.score, "double", sanitize_text(text))
    return documents.withColumn(output, score_col)


def _sample_by_role(corpus: DataFrame, trusted_ids: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` texts per role, with a pseudorandom ``draw`` column as a sort key."""
    ids_df = trusted_ids.select(
        trusted_ids[0].cast(corpus.schema["id"].dataType).alias("id")
    )
    matched_ids = lookup_join(
        corpus.select("id"), ids_df.distinct(), "id", "semi"
    ).distinct()
    sampled_ids = matched_ids.orderBy(F.xxhash64(F.lit("trusted"), "id")).limit(size)
    flagged_df = corpus.join(
        F.broadcast(sampled_ids.withColumn("trusted", F.lit(True))), "id", "left"
    )

    sample_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit("unlabelled"), "id", "text"), 11)
        / 2.0**53
    )
    is_sampled = (sample_key < size / max(corpus.count(), 1)).alias("unlabelled")
    roles_df = flagged_df.select(
        "text", sample_key.alias("draw"), "trusted", is_sampled
    )
    return roles_df.where(F.col("trusted") | F.col("unlabelled"))


def _collect_profiles(
    profiles_df: DataFrame, most: int, words: list[int]
) -> tuple[list, list]:
    """Collect up to ``most`` ``draw`` keys and profiles per role, keeping only ``words``."""
    selected_words = F.array_intersect(
        "profile.words", F.lit(np.array(words, np.int32))
    )
    pruned_df = profiles_df.withColumn(
        "profile", F.col("profile").withField("words", selected_words)
    )
    tables = [
        pruned_df.where(role).orderBy("draw").limit(most).toArrow() for role in _ROLES
    ]
    return [t["draw"].to_numpy() for t in tables], [
        t["profile"].combine_chunks() for t in tables
    ]


def _select_discriminative_words(
    profiles_df: DataFrame, trusted: np.ndarray, unlabelled: np.ndarray
) -> list[int]:
    """Select words by a two-proportion z-test between two samples, given as ``draw`` keys."""
    if not len(trusted) or not len(unlabelled):
        return []
    sizes = [len(trusted), len(unlabelled)]
    labels = {
        "draw": np.hstack([trusted, unlabelled]),
        "good": np.repeat([True, False], sizes),
    }
    labels_df = F.broadcast(profiles_df.sparkSession.createDataFrame(pa.table(labels)))

    trusted_count = F.count_if("good")
    unlabelled_count = F.count_if(~F.col("good"))
    pooled_rate = (trusted_count + unlabelled_count + 1) / (sum(sizes) + 2)
    std_error = F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / sizes[0] + 1 / sizes[1]))
    z_score = (
        F.abs(trusted_count / sizes[0] - unlabelled_count / sizes[1]) / std_error
    ).alias("distance")
    words_df = profiles_df.join(labels_df, "draw").select(
        "good", F.explode("profile.words").alias("word")
    )
    significant_df = (
        words_df.groupBy("word")
        .agg(z_score)
        .where(F.col("distance") >= STANDARD_ERRORS)
    )
    return [
        row.word
        for row in significant_df.orderBy(F.desc("distance"), "word").take(
            TELLING_WORDS
        )
    ]
