"""Test language identification against pure Python naive Bayes and on held-out documents."""

import math
from collections import Counter

import pyarrow as pa
import pytest
import regex

from reelkin.llm import corpus, jobs, language
from reelkin.llm.language import NgramHasher, fit_language_model, identify_language
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import rows_of, read_stored_rows

LANGUAGES = ["de", "en", "es"]


def hash_ngrams(text, hasher):
    normalized = regex.sub(r"\P{L}+", " ", f" {text.lower()} ")
    for start in range(len(normalized)):
        state = 0
        for character in normalized[start : start + hasher.longest]:
            state = (state ^ ord(character)) * 0x9E3779B1 % 2**32
            yield state >> (32 - hasher.bits)


def test_posteriors_match_reference_naive_bayes(spark, draw):
    hasher = NgramHasher(bits=10)
    langs = [*LANGUAGES, "en"] * 5
    train_texts = [prose(draw, 30, lang) for lang in langs]
    model = fit_language_model(
        make_documents(spark, train_texts, langs=langs), hasher, smoothing=0.5
    )
    counts = {lang: Counter() for lang in LANGUAGES}
    for text, lang in zip(train_texts, langs):
        counts[lang].update(hash_ngrams(text, hasher))

    def compute_joint_score(text, lang):
        total = counts[lang].total() + 0.5 * hasher.buckets
        log_probs = (
            math.log((counts[lang][b] + 0.5) / total) for b in hash_ngrams(text, hasher)
        )
        return math.exp(sum(log_probs)) * langs.count(lang)

    texts = ["e", "An", "ER, as!", "sh ß", "n s"]
    for text, prediction in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        scores = {lang: compute_joint_score(text, lang) for lang in LANGUAGES}
        assert prediction["lang"] == max(scores, key=scores.get)
        assert prediction["score"] == pytest.approx(
            max(scores.values()) / sum(scores.values()), 1e-4
        )


def test_accuracy_on_held_out_documents(spark, sample_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(sample_data, "documents")
    }
    held_out = jobs.document_languages(spark, sample_data).where("held_out").collect()
    assert len(held_out) > len(labels) / 4
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )


def test_training_excludes_held_out_documents(spark, draw):
    docs_df = make_documents(spark, [prose(draw, 20) for _ in range(30)])
    held_out_ids = {
        row.doc_id for row in docs_df.where(corpus.is_language_holdout()).collect()
    }
    langs = ["xx" if doc_id in held_out_ids else "en" for doc_id in range(30)]
    model = corpus.train_language_model(
        make_documents(spark, [prose(draw, 20)] * 30, langs=langs)
    )
    assert held_out_ids and model.languages == ["en"]


def test_only_texts_without_letters_are_undetermined(spark, draw):
    train_texts = [*(prose(draw, 50, lang) for lang in LANGUAGES), "unlabelled", "42"]
    model = fit_language_model(
        make_documents(spark, train_texts, langs=[*LANGUAGES, None, "digits"])
    )
    assert model.languages == LANGUAGES
    predictions = rows_of(
        identify_language(make_documents(spark, EDGE_CASE_TEXTS), model),
        "doc_id",
        "language.*",
    )
    for text, (_, lang, score) in zip(EDGE_CASE_TEXTS, predictions):
        if regex.search(r"\p{L}", text or ""):
            assert lang in LANGUAGES and 1 / 3 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_prediction_uses_full_text_and_breaks_ties_alphabetically(spark, draw):
    shared_text = prose(draw, 50)
    train_df = make_documents(
        spark,
        [shared_text, shared_text, prose(draw, 50, "de")],
        langs=["zz", "en", "de"],
    )
    texts = pa.array([shared_text, prose(draw, 5_000) + prose(draw, 10_000, "de")])
    tied_prediction, long_text_prediction = (
        fit_language_model(train_df).predict(texts).to_pylist()
    )
    assert tied_prediction == {"lang": "en", "score": pytest.approx(0.5)}
    assert long_text_prediction["lang"] == "de"


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = make_documents(spark, ["some text"], langs=[None])
    predictions_df = identify_language(docs_df, fit_language_model(docs_df))
    assert rows_of(predictions_df, "language.*") == [("und", 0)]


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 8 * NgramHasher().buckets)
    with pytest.raises(ValueError, match="More than 2 languages"):
        fit_language_model(make_documents(spark, ["a", "b", "c"], langs=LANGUAGES))
