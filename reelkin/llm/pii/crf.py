"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over tokens.

A labelling splits a text into segments. An entity is a bounded-length segment with a kind, scored
by summing its span-level feature weights for that kind. Every other token is a segment labelled
"outside", with score 0. Each pair of adjacent labels adds a transition weight, which is 0 between
two outside tokens. Boundaries and kinds are decoded jointly by dynamic programming.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelkin.llm.pii.patterns import Span
from reelkin.llm.pii.segments import NUM_FEATURES, CandidateSegments, Tokens

Example = tuple[str, Sequence[Span]]

EPOCHS, BATCH_SIZE, LEARNING_RATE = 4, 100, 0.4
# A feature is treated as unknown unless it occurs in at least this many candidates or gold entities.
MIN_CANDIDATES, MIN_ENTITIES = 10, 3
# Index of the outside label: the last row and column of the transition matrix.
OUTSIDE = -1


class Segment(NamedTuple):
    """An entity over the token range ``[first, after)``; ``label`` is the index of its kind."""

    first: int
    after: int
    label: int
    score: float


@dataclass(frozen=True)
class SpanModel:
    """CRF model with sorted feature keys, per-kind feature weights and a transition matrix.

    The weight matrix ends with one row per feature for out-of-vocabulary values.
    """

    kinds: tuple[str, ...]
    keys: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        """Map each feature key to its row index in the weight matrix."""
        rows = np.searchsorted(self.keys, keys)
        unknown_rows = len(self.keys) + np.arange(NUM_FEATURES)
        return np.where(self.keys.take(rows, mode="clip") == keys, rows, unknown_rows)

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the entity spans in the highest-scoring labelling of each text."""
        tokens = Tokens(texts)
        # Relabelling an entity's tokens as outside changes two transitions. Prune candidates whose
        # score is too low for those transitions to offset, as they cannot be on the best path.
        max_entry_gain = (
            self.transitions[:, :OUTSIDE] - self.transitions[:, OUTSIDE:]
        ).max(axis=0)
        max_exit_gain = (self.transitions[:OUTSIDE] - self.transitions[OUTSIDE]).max(
            axis=1
        )
        candidates = [[] for _ in range(len(texts))]
        for length, starts, keys in CandidateSegments(tokens).by_length():
            scores = sum(self.weights[rows] for rows in self.rows_of(keys).T)
            for row, label in np.argwhere(
                scores + max_entry_gain + max_exit_gain > 0
            ).tolist():
                start = int(starts[row])
                segment = Segment(
                    start, start + length, label, float(scores[row, label])
                )
                candidates[tokens.text[start]].append(segment)

        transitions = self.transitions.tolist()
        return [
            [
                Span(
                    self.kinds[label],
                    int(tokens.start[start]),
                    int(tokens.end[end - 1]),
                )
                for start, end, label, _ in viterbi_decode(text_candidates, transitions)
            ]
            for text_candidates in candidates
        ]


def viterbi_decode(
    candidates: Sequence[Segment], transitions: list[list[float]]
) -> list[Segment]:
    """Run Viterbi decoding, visiting only the token boundaries where a candidate starts or ends.

    Each text is assumed to have an outside token before its start and after its end.
    """
    segments_by_start: dict[int, list[Segment]] = {}
    for segment in sorted(candidates):
        segments_by_start.setdefault(segment.first, []).append(segment)
    # A path is (score, last label, backpointer), where the backpointer is a linked list of entities.
    paths_by_end: dict[int, list[tuple]] = {segment.after: [] for segment in candidates}
    outside_path = (0.0, OUTSIDE, None)

    def find_best_transition(paths: list[tuple], label: int) -> tuple:
        extensions = (
            (score + transitions[prev_label][label], backpointer)
            for score, prev_label, backpointer in paths
        )
        return max(extensions, key=lambda extension: extension[0])

    for boundary in sorted({*segments_by_start, *paths_by_end}):
        paths = [outside_path, *paths_by_end.pop(boundary, ())]
        for segment in segments_by_start.get(boundary, ()):
            score, backpointer = find_best_transition(paths, segment.label)
            paths_by_end[segment.after].append(
                (score + segment.score, segment.label, (segment, backpointer))
            )
        score, backpointer = find_best_transition(paths, OUTSIDE)
        outside_path = (score, OUTSIDE, backpointer)

    entities, backpointer = [], outside_path[2]
    while backpointer:
        segment, backpointer = backpointer
        entities.append(segment)
    return entities[::-1]


def fit_span_model(examples: Sequence[Example]) -> SpanModel:
    """Fit the CRF on short labelled texts by maximising conditional likelihood with AdaGrad.

    All examples are held in memory, so the caller must limit their size. Labelled spans that are
    not candidate segments cannot be predicted and are treated as outside during training.
    """
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    batches = [
        Lattice(examples[start : start + BATCH_SIZE], kinds)
        for start in range(0, len(examples), BATCH_SIZE)
    ]
    if not any(batch.truth.any() for batch in batches):
        raise ValueError("No example has an entity with a digit or an at sign")
    keys = np.union1d(
        _frequent_keys([batch.keys for batch in batches], MIN_CANDIDATES),
        _frequent_keys(
            [batch.keys[batch.truth.any(axis=1)] for batch in batches], MIN_ENTITIES
        ),
    )
    model = SpanModel(
        kinds,
        keys,
        np.zeros((len(keys) + NUM_FEATURES, len(kinds))),
        np.zeros((len(kinds) + 1,) * 2),
    )

    params = (model.weights, model.transitions)
    accumulators = [np.full(param.shape, 1e-2) for param in params]
    indexed_batches = [
        (batch, model.rows_of(batch.keys).astype(np.int32)) for batch in batches
    ]
    for batch, weight_rows in indexed_batches * EPOCHS:
        for param, accumulator, grad in zip(
            params, accumulators, batch.gradient(model, weight_rows)
        ):
            accumulator += grad**2
            param += LEARNING_RATE * grad / np.sqrt(accumulator)
    return model


def _frequent_keys(key_batches: list[np.ndarray], min_count: int) -> np.ndarray:
    batch_keys, batch_counts = map(
        np.hstack, zip(*(np.unique(batch, return_counts=True) for batch in key_batches))
    )
    unique_keys, inverse = np.unique(batch_keys, return_inverse=True)
    counts = np.bincount(inverse, batch_counts)
    return unique_keys[counts >= min(min_count, counts.max())]


class Lattice:
    """All possible labellings of a batch of examples, along with the gold labels."""

    def __init__(self, examples: Sequence[Example], kinds: tuple[str, ...]) -> None:
        tokens = Tokens(pa.array([text for text, _ in examples], pa.string()))
        candidates = list(CandidateSegments(tokens).by_length())
        candidates = candidates or [
            (1, np.zeros(0, np.int64), np.zeros((0, NUM_FEATURES), np.uint64))
        ]
        first_tokens = np.hstack([starts for _, starts, _ in candidates])
        last_tokens = np.hstack(
            [starts + length - 1 for length, starts, _ in candidates]
        )
        self.keys = np.vstack([keys for _, _, keys in candidates])
        self.text = tokens.text[first_tokens]
        text_offsets = np.searchsorted(tokens.text, self.text)
        self.first = first_tokens - text_offsets
        self.after = last_tokens + 1 - text_offsets
        # Shorter texts are padded with outside tokens, which does not affect their scores.
        self.shape = (len(examples), self.after.max(initial=0) + 2, len(kinds) + 1)

        candidate_spans = zip(
            self.text.tolist(),
            tokens.start[first_tokens].tolist(),
            tokens.end[last_tokens].tolist(),
        )
        span_to_idx = {span: idx for idx, span in enumerate(candidate_spans)}
        self.truth = np.zeros((len(first_tokens), len(kinds)))
        for text_idx, (_, spans) in enumerate(examples):
            for kind, start, end in spans:
                if (text_idx, start, end) in span_to_idx:
                    self.truth[span_to_idx[text_idx, start, end], kinds.index(kind)] = 1

    def gradient(
        self, model: SpanModel, weight_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature weight and transition gradients (observed minus expected counts)."""
        scores = model.weights[weight_rows].sum(axis=1)
        entity_probs, expected_transitions = self.marginals(scores, model.transitions)
        residuals = np.repeat(self.truth - entity_probs, weight_rows.shape[1], axis=0)
        weight_grad = np.column_stack(
            [
                np.bincount(weight_rows.ravel(), column, len(model.weights))
                for column in residuals.T
            ]
        )
        transition_grad = self._true_steps() - expected_transitions
        transition_grad[OUTSIDE, OUTSIDE] = 0
        return weight_grad, transition_grad

    def marginals(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each candidate's marginal probability per kind and the expected transition counts.

        Uses the forward-backward algorithm: ``forward`` sums the labellings up to a boundary by
        their last label, and ``backward`` sums those after it by their first label. The products
        do not overflow as long as the texts are short.
        """
        potentials = np.exp(scores)
        exp_transitions = np.exp(transitions)
        forward, backward = np.zeros((2, *self.shape))
        forward[:, 0, OUTSIDE] = backward[:, -1, OUTSIDE] = 1
        segment_ids_by_start = [
            np.flatnonzero(self.first == pos) for pos in range(self.shape[1] - 1)
        ]

        for pos, segment_ids in enumerate(segment_ids_by_start):
            incoming = forward[:, pos] @ exp_transitions
            text_indices = self.text[segment_ids]
            forward[:, pos + 1, OUTSIDE] = incoming[:, OUTSIDE]
            forward[text_indices, self.after[segment_ids], :OUTSIDE] += (
                incoming[text_indices, :OUTSIDE] * potentials[segment_ids]
            )
        segment_backward = np.zeros_like(potentials)
        for pos, segment_ids in reversed(list(enumerate(segment_ids_by_start))):
            outgoing = (
                backward[self.text[segment_ids], self.after[segment_ids]]
                @ exp_transitions[:OUTSIDE].T
            )
            segment_backward[segment_ids] = potentials[segment_ids] * outgoing
            np.add.at(
                backward[:, pos, :OUTSIDE],
                self.text[segment_ids],
                segment_backward[segment_ids],
            )
            backward[:, pos, OUTSIDE] = backward[:, pos + 1] @ exp_transitions[OUTSIDE]

        forward /= forward[:, -1:, OUTSIDE:]
        entity_probs = (forward[self.text, self.first] @ exp_transitions)[
            :, :OUTSIDE
        ] * segment_backward
        return (
            entity_probs,
            np.einsum("tba,tbc->ac", forward, backward) * exp_transitions,
        )

    def _true_steps(self) -> np.ndarray:
        """Count the label transitions in the gold labellings."""
        prev_labels, next_labels = np.full((2, *self.shape[:2]), OUTSIDE)
        segment_ids, labels = np.nonzero(self.truth)
        prev_labels[self.text[segment_ids], self.after[segment_ids]] = labels
        next_labels[self.text[segment_ids], self.first[segment_ids]] = labels
        counts = np.zeros((self.shape[2],) * 2)
        np.add.at(counts, (prev_labels, next_labels), 1)
        return counts
