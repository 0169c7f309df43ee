"""Test the positive-unlabelled quality classifier and the text statistics it uses as features."""

import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from reelkin.llm import jobs, quality, text_statistics
from reelkin.llm.quality import fit_quality_model, fit_to_profiles, score_quality
from reelkin.llm.text_statistics import profile
from reelkin.llm.unlabelled_learning import minimise_risk, probabilities
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, junk, prose
from tests.support import rows_of, read_stored_rows


def compute_text_statistics(texts):
    return np.array(profile(pa.array(texts)).field("statistics").to_pylist())


def test_statistics_match_known_values():
    stats = dict(
        zip(
            text_statistics.STATISTIC_NAMES,
            compute_text_statistics(["", "We go GO 42\nWe go GO 42"])[1],
        )
    )
    assert stats["capitals"] == pytest.approx(6 / 23)
    assert stats["log_words"] == pytest.approx(np.log(9))
    assert stats["short_words"] == 6 / 8
    assert stats["words_without_letters"] == stats["stuttered_words"] == 2 / 8
    assert stats["distinct_words"] == stats["repeated_word_pairs"] == 3 / 8
    assert stats["word_concentration"] == pytest.approx((2 + 12 + 2) / 56)
    assert stats["repeated_lines"] == 1 / 2


def test_statistics_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert (
        compute_text_statistics(texts)
        == np.vstack([compute_text_statistics([text]) for text in texts])
    ).all()


@pytest.mark.parametrize("share", [0.3, 0.85, 1.0])
def test_estimates_prior_and_detects_spam_without_negative_labels(draw, share):
    def generate_texts(size, positive_fraction):
        generators = [
            prose if i < positive_fraction * size else junk for i in range(size)
        ]
        return pa.array(
            [generate(draw, draw.randint(40, 300)) for generate in generators]
        )

    model = fit_to_profiles(
        profile(generate_texts(500, 1)), profile(generate_texts(1000, share)), words=[]
    )
    assert model.prior == pytest.approx(share, abs=0.08)
    assert np.mean(model.score(generate_texts(200, 1)).to_numpy() >= 0.3) >= 0.97
    if share < 1:
        assert np.mean(model.score(generate_texts(200, 0)).to_numpy() < 0.3) >= 0.97


def test_detects_spam_that_differs_only_in_vocabulary(spark, draw):
    def generate_texts(size):
        """Generate texts with a spam keyword in every third one."""
        keywords = ["Casino" if i % 3 == 0 else "Garden" for i in range(size)]
        return [
            f"{prose(draw, 40)} {keyword} {prose(draw, 40)}" for keyword in keywords
        ]

    docs_df = make_documents(spark, generate_texts(900))
    model = fit_quality_model(docs_df, docs_df.where("doc_id % 3 = 1").select("doc_id"))
    assert model.prior == pytest.approx(2 / 3, abs=0.05)
    assert (
        list(model.score(pa.array(generate_texts(90))).to_numpy() >= 0.3)
        == [False, True, True] * 30
    )


def test_risk_stays_non_negative_when_model_can_overfit():
    positive, unlabelled = np.random.default_rng(0).normal(size=(2, 50, 400))
    positive[:, 0] = unlabelled[:, 0] = 1
    weights = minimise_risk(positive, unlabelled, 0.8, ceilings=np.full(400, np.inf))
    positive_loss, unlabelled_loss = (
        -np.log1p(-probabilities(x, weights)).mean() for x in (positive, unlabelled)
    )
    assert unlabelled_loss - 0.8 * positive_loss > -0.05


def test_predicts_held_out_labels_without_leakage(spark, sample_data):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(sample_data, "labels")
    }
    scores = rows_of(jobs.quality_scores(spark, sample_data))
    for expected_label in (0, 1):
        predictions = [
            row[3] for row in scores if row[1] and labels.get(row[0]) == expected_label
        ]
        assert predictions.count(expected_label) >= 0.9 * len(predictions) > 0

    flipped_labels = [
        (i, q ^ (zlib.crc32(str(i).encode()) % 5 == 0)) for i, q in labels.items()
    ]
    tables = {
        "documents": spark.read.parquet(f"{sample_data}/documents.parquet").drop(
            "lang", "source"
        ),
        "labels": spark.createDataFrame(
            [*flipped_labels, (None, 1)] * 2, "doc_id bigint, quality int"
        ),
    }
    assert rows_of(jobs.quality_scores(spark, tables)) == scores


def test_training_sample_is_bounded_with_duplicate_rows(spark, draw, monkeypatch):
    monkeypatch.setattr(quality, "fit_to_profiles", Mock(wraps=fit_to_profiles))
    texts = [prose(draw, 20) for _ in range(400)] + ["one row"] * 200
    docs_df = make_documents(spark, texts, ids=[*range(400), *[5] * 200])
    fit_quality_model(docs_df, docs_df.select("doc_id"), sample_size=50)
    positive, unlabelled, *_ = quality.fit_to_profiles.call_args.args
    assert len(positive) == 50 and 15 <= len(unlabelled) <= 50


def test_heavily_duplicated_unlabelled_text_is_not_scored_as_spam(spark, draw):
    texts = [prose(draw, draw.randint(50, 150)) for _ in range(400)] + [
        prose(draw, 100)
    ] * 200
    docs_df = make_documents(spark, texts)
    model = fit_quality_model(docs_df, docs_df.where("doc_id < 200").select("doc_id"))
    assert model.score(pa.array(texts[-1:]))[0].as_py() > 0.5


def test_model_without_positive_examples_rejects_only_blank_texts(spark):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(
        docs_df, spark.createDataFrame([(999,), (None,)], "id int")
    )
    scores = [
        score
        for _, score in rows_of(score_quality(docs_df, model), "doc_id", "quality")
    ]
    assert scores == [0.5 if (text or "").strip() else 0 for text in EDGE_CASE_TEXTS]
