"""Test licence scanning against a brute-force phrase search."""

import re

import pytest

from reelkin.llm import jobs
from reelkin.llm.licence_templates import TEMPLATES, Template
from reelkin.llm.licences import inverse_document_frequencies, scan_licences
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents
from tests.support import rows_of, read_stored_rows

LICENCE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def expected_licence_row(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in LICENCE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def detect_licence_labels(spark, texts, **scan_options):
    scanned_df = scan_licences(make_documents(spark, texts), **scan_options)
    return [
        set(labels)
        for _, labels in rows_of(scanned_df, "doc_id", "licences.matches.label")
    ]


def test_licence_report_matches_reference_phrase_search(spark, draw, tiny_data):
    vocabulary = "MIT mit License license, APACHE general Public (public) licenseé émit x9 -".split()
    texts = [
        " ".join(draw.choices(vocabulary, k=draw.randint(0, 40))) for _ in range(300)
    ]
    texts += [
        "ends with MIT",
        "License starts this",
        "mit_license " * 5_000,
        *EDGE_CASE_TEXTS,
    ]
    texts += [row["text"] for row in read_stored_rows(tiny_data, "documents")]
    report = jobs.licence_report(
        spark, {"documents": make_documents(spark, texts)}
    ).collect()

    actual = sorted(tuple(row[name] for name in BASE_COLUMNS) for row in report)
    assert actual == [expected_licence_row(*row) for row in enumerate(texts)]
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.6 <= row.score <= 1 if row.labels else row.score == 0


def test_each_template_matches_its_own_text(spark):
    texts = [
        f"Some words. {re.sub('[{}]', '', template.text)}. More."
        for template in TEMPLATES
    ]
    for template, labels in zip(TEMPLATES, detect_licence_labels(spark, texts)):
        assert template.label in labels


def test_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    template = Template(
        "fruit", "{ripe mango} may be eaten by any of the guests at {high noon} only"
    )
    expected = {
        "RIPE MANGO may well be eaten by any of our guests, at high noon only": True,
        "ripe mango may be eaten by any of the guests at noon only": False,
        "ripe mango may be eaten by any of the guests at noon high only": False,
        "ripe mango may be eaten by any of the guests"
        + " or not" * 9
        + " at high noon": False,
        "ripe mango a b c d e f g h i high noon": False,
    }
    detected_labels = detect_licence_labels(spark, list(expected), templates=[template])
    assert list(map(bool, detected_labels)) == list(expected.values())


def test_idf_counts_documents_not_occurrences(spark):
    docs_df = make_documents(
        spark, ["mit mit mit license", "license", "a license", None]
    )
    idf = inverse_document_frequencies(docs_df, [b"license", b"mit", b"unused"])
    assert idf[b"license"] < idf[b"mit"] < idf[b"unused"]


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(
            make_documents(spark, ["text"]), [Template("vague", "no braces here")]
        )
