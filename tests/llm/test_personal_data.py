"""Test the PII span model and rule-based detection. All addresses and numbers are synthetic."""

import hashlib
import math
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import jobs
from reelkin.llm.pii.crf import (
    OUTSIDE,
    Lattice,
    Segment,
    viterbi_decode,
    fit_span_model,
)
from reelkin.llm.pii.detection import PiiDetector, default_model, redact_personal_data
from reelkin.llm.pii.examples import generate_labelled_examples
from reelkin.llm.pii.patterns import Span, find_confirmed_spans
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents
from tests.support import rows_of, read_stored_rows

KINDS = ["email", "ip", "card", "phone"]
PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
FRAGMENTS = [
    *"a@.-+ ()é\n",
    "0",
    "25",
    "256",
    "0000",
    "1.2",
    "b.c",
    "4111 1111",
    "+1 555 0100",
]


def find_regex_spans(text):
    """Return the valid spans matched by the reference regexes, sorted by start offset."""

    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in zip(KINDS, PATTERNS)
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def enumerate_labellings(segments, num_tokens, start=0):
    """Yield every labelling of the tokens from ``start`` using ``segments`` and ``OUTSIDE``."""
    if start == num_tokens:
        yield []
    for head in (Segment(start, start + 1, OUTSIDE, 0.0), *segments):
        if head.first == start < num_tokens:
            yield from (
                [head, *tail]
                for tail in enumerate_labellings(segments, num_tokens, head.after)
            )


def total(labelling, transitions):
    labels = [OUTSIDE, *(segment.label for segment in labelling), OUTSIDE]
    transition_score = sum(transitions[a][b] for a, b in zip(labels, labels[1:]))
    return transition_score + sum(segment.score for segment in labelling)


def random_transitions(rng):
    transitions = rng.normal(size=(3, 3))
    transitions[OUTSIDE, OUTSIDE] = 0
    return transitions


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_confirmed_spans_match_reference_regexes(text):
    assert sorted(find_confirmed_spans(text)) == sorted(find_regex_spans(text))


def test_scans_long_character_runs_in_linear_time():
    start_time = time.process_time()
    assert not find_confirmed_spans(
        "a" * 300_000 + "@ " + "9" * 300_000 + ".1.2.3 " + "7" * 300_000
    )
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_labelling(seed):
    rng = np.random.default_rng(seed)
    transitions = random_transitions(rng)
    spans = {tuple(sorted(rng.choice(9, 2, replace=False))) for _ in range(8)}
    segments = [
        Segment(*span, label, rng.normal(1)) for span in spans for label in (0, 1)
    ]
    best_path = max(
        enumerate_labellings(segments, 8), key=lambda path: total(path, transitions)
    )
    assert viterbi_decode(segments, transitions.tolist()) == [
        s for s in best_path if s.label != OUTSIDE
    ]


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lattice = Lattice(
        [("1-2 a 3", []), ("a much longer text with 4 5 6", [])], ("x", "y")
    )
    scores = rng.normal(size=lattice.truth.shape)
    transitions = random_transitions(rng)
    marginals, _ = lattice.marginals(scores, transitions)

    marginal_by_segment = {
        Segment(
            lattice.first[row], lattice.after[row], kind, scores[row, kind]
        ): marginals[row, kind]
        for row in np.flatnonzero(lattice.text == 0)
        for kind in (0, 1)
    }
    weighted_paths = [
        (path, math.exp(total(path, transitions)))
        for path in enumerate_labellings(marginal_by_segment, 5)
    ]
    for segment, marginal in marginal_by_segment.items():
        segment_weight = sum(
            weight for path, weight in weighted_paths if segment in path
        )
        assert marginal == pytest.approx(
            segment_weight / sum(weight for _, weight in weighted_paths)
        )


def test_span_precision_and_recall_on_held_out_examples():
    examples = generate_labelled_examples(1000, seed=99)
    predictions = default_model().spans(pa.array([text for text, _ in examples]))
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, (_, expected) in zip(predictions, examples)
    )
    assert true_positives >= 0.98 * sum(map(len, predictions))
    assert true_positives >= 0.98 * sum(len(expected) for _, expected in examples)


def test_model_recalls_confirmed_spans_and_adds_only_cards_or_phones(sample_data):
    texts = pa.array(
        [row["text"] for row in read_stored_rows(sample_data, "documents")]
    )
    spans = PiiDetector(default_model()).findings(texts).flatten().to_pylist()
    is_recalled = [span["predicted"] for span in spans if span["confirmed"]]
    assert len(is_recalled) > 40 and np.mean(is_recalled) >= 0.95
    assert {span["kind"] for span in spans if not span["confirmed"]} <= {
        "card",
        "phone",
    }


def test_model_learns_new_entity_types_from_examples():
    examples = [
        (f"badge B-{n} in room {n}", [Span("badge", 6, 11)]) for n in range(100, 400)
    ]
    predictions = fit_span_model(examples).spans(
        pa.array(["my badge B-977 in room 512"])
    )
    assert predictions == [[Span("badge", 9, 14)]]
    with pytest.raises(ValueError, match="No example"):
        fit_span_model([("no entity", [])])


def test_redaction_replaces_only_pii(spark):
    non_pii_text = "In 1999, version 2.0.1 cost $1,250.00; see page 12 of 2024-03-15, or 3.14159265."
    expected = {
        "Write to jo.doe+x@mail.example.org, or 😀 10.0.0.255.": "Write to <EMAIL>, or 😀 <IP>.",
        "Call (415) 555-0134 now": "Call <PHONE> now",
        "her SSN is 078-05-1120.": "her SSN is <SSN>.",
        "pay to DE89 3704 0044 0532 0130 00 today": "pay to <IBAN> today",
        "ring +1 (555) 555-0199 4111111111111111 now": "ring <PHONE> <CARD> now",
        "from 4111111111111111@example.com": "from <EMAIL>",
        non_pii_text: non_pii_text,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted_df = redact_personal_data(make_documents(spark, list(expected)))
    assert [text for _, text in rows_of(redacted_df, "doc_id", "text")] == list(
        expected.values()
    )


def test_report_includes_all_confirmed_spans(spark, draw, tiny_data):
    texts = ["".join(draw.choices(FRAGMENTS, k=40)) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "😀 1.2.3.4@b.c " * 2_000, "0" * 5_000 + " 1 2" * 5_000]
    texts += [row["text"] for row in read_stored_rows(tiny_data, "documents")]
    report = rows_of(
        jobs.personal_data_report(spark, {"documents": make_documents(spark, texts)})
    )
    for text, (_, *counts, digest, spans) in zip(texts, report, strict=True):
        regex_spans = find_regex_spans(text or "")
        expected = [":".join(map(str, span)) for span in regex_spans]
        assert counts == [
            sum(span[0] == kind for span in regex_spans) for kind in KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert list(filter(set(expected).__contains__, spans.split(","))) == expected
