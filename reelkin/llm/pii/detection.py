"""PII detection over a corpus using the span model, and redaction with placeholders."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.common.batches import as_column, apply_in_chunks, sanitize_text
from reelkin.llm.pii.crf import SpanModel, fit_span_model
from reelkin.llm.pii.examples import generate_labelled_examples
from reelkin.llm.pii.patterns import STANDARD_KINDS, Span, find_confirmed_spans

TRAINING_EXAMPLES = 6_000
RESULT_TYPE = "array<struct<kind: string, start: int, end: int, predicted: boolean, confirmed: boolean>>"
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "predicted": pa.bool_(),
        "confirmed": pa.bool_(),
    }
)


@cache
def default_model(examples: int = TRAINING_EXAMPLES) -> SpanModel:
    """Train a model on synthetic emails, IP addresses, card and phone numbers, SSNs and IBANs."""
    return fit_span_model(generate_labelled_examples(examples))


def find_personal_data(
    documents: DataFrame,
    model: SpanModel | None = None,
    text: Column | str = "text",
    output: str = "personal_data",
) -> DataFrame:
    """Add a column of PII spans for each full text, sorted by ``start`` (in code points) and kind.

    Spans found by the model are marked ``predicted``; spans in a standard format that pass
    rule-based validation are marked ``confirmed``. A confirmed span is always reported and replaces
    any predicted span it contains. Null and empty texts have no spans. Rows are processed
    independently, including duplicates. Overwrites ``output`` and preserves all other columns.
    """
    detector = PiiDetector(model or default_model())
    findings_col = apply_in_chunks(
        documents, detector.findings, RESULT_TYPE, sanitize_text(text)
    )
    return documents.withColumn(output, findings_col)


def redact_personal_data(
    documents: DataFrame,
    model: SpanModel | None = None,
    text: Column | str = "text",
    output: str = "text",
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder using the first span's kind. Texts without
    PII, including nulls, are unchanged. All rows and other columns are preserved.
    """
    detector = PiiDetector(model or default_model())
    redacted_col = apply_in_chunks(
        documents, detector.redactions, "string", sanitize_text(text)
    )
    return documents.withColumn(output, F.coalesce(redacted_col, as_column(text)))


@dataclass(frozen=True)
class PiiDetector:
    """Applies a span model and rule-based validation to chunks of texts."""

    model: SpanModel

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return the PII spans for each text."""
        findings_by_row = self._find(texts)
        return pa.array(
            [findings_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_FINDING_TYPE),
        )

    def redactions(self, texts: pa.Array) -> pa.Array:
        """Return each text with its PII spans replaced by placeholders, or null if it has none."""
        redacted = [None] * len(texts)
        for row, findings in self._find(texts).items():
            text, parts, cursor = texts[row].as_py(), [], 0
            for kind, start, end, *_ in findings:
                if start >= cursor:
                    parts += [text[cursor:start], f"<{kind.upper()}>"]
                cursor = max(cursor, end)
            redacted[row] = "".join([*parts, text[cursor:]])
        return pa.array(redacted, pa.string())

    def _find(self, texts: pa.Array) -> dict[int, list[tuple]]:
        """Map each row with PII to its findings. Texts without a digit or ``@`` cannot match."""
        candidate_rows = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]"))
        candidate_texts = texts.take(candidate_rows)
        merged = (
            _merge_spans(set(predicted), set(find_confirmed_spans(text)), len(text))
            for text, predicted in zip(
                candidate_texts.to_pylist(), self.model.spans(candidate_texts)
            )
        )
        return {
            row: findings
            for row, findings in zip(candidate_rows.tolist(), merged)
            if findings
        }


def _merge_spans(
    predicted: set[Span], confirmed: set[Span], text_length: int
) -> list[tuple]:
    confirmed_mask = np.zeros(text_length, bool)
    for span in confirmed:
        confirmed_mask[span.start : span.end] = True
    uncovered = {
        span for span in predicted if not confirmed_mask[span.start : span.end].all()
    }

    def sort_key(span: Span) -> tuple:
        return span.start, (*STANDARD_KINDS, span.kind).index(span.kind), span.end

    return [
        (*s, s in predicted, s in confirmed)
        for s in sorted(confirmed | uncovered, key=sort_key)
    ]
