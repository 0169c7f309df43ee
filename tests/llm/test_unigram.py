"""Test token counts against exhaustive segmentation and SentencePiece's own unigram search."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reelkin.llm import jobs
from reelkin.llm.tokens import unigram
from reelkin.llm.tokens.unigram import (
    SuffixIndex,
    PrefixTrie,
    TokenCounter,
    UnigramModel,
)
from reelkin.llm.tokens.vocabularies import read_vocabulary, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents
from tests.support import rows_of, read_stored_rows

VOCABULARIES = st.dictionaries(
    st.text("ab é", min_size=1, max_size=4), st.integers(-9, -1).map(float), min_size=1
)
# Appended to a SentencePiece model, these bytes set its type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_file(resolve_tokenizer_path(jobs.PIECES_FILE))


def viterbi(text, scores):
    """Return the best score and its token count, without pre-tokenization or prefix sharing."""
    max_piece_length = max(map(len, scores))
    unknown_score = min(scores.values()) - 10
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[start][0] + scores[text[start:end]], best[start][1] + 1)
            for start in range(max(end - max_piece_length, 0), end)
            if text[start:end] in scores
        ]
        if text[end - 1] not in scores:
            candidates.append(
                (best[-1][0] + unknown_score, best[-1][1] + len(text[end - 1].encode()))
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1]


@settings(max_examples=300, deadline=None)
@given(VOCABULARIES, st.lists(st.text("ab éc", max_size=12), max_size=5))
def test_token_counts_match_viterbi_segmentation(scores, texts):
    actual = (
        TokenCounter(UnigramModel(scores))
        .count(pa.array(texts, pa.string()))
        .to_pylist()
    )
    expected = [viterbi(text, scores) for text in texts]
    assert [(row["log_probability"], row["n_tokens"]) for row in actual] == expected


def test_shared_prefixes_are_scored_once(model):
    trie = PrefixTrie(
        pa.array([" inter", " interest", " internal", " interest"]), SuffixIndex(model)
    )
    assert trie.size == 1 + len(" interest") + len("nal")
    assert len(set(trie.terminals)) == 3


@settings(max_examples=200, deadline=None)
@given(
    VOCABULARIES, st.lists(st.text("ab éc", max_size=12), max_size=5), st.integers(0, 3)
)
def test_long_word_scores_are_independent_of_trie_depth(scores, words, depth):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(unigram, "TRIE_DEPTH", depth)
        patch.setattr(unigram, "NARROWEST_LEVEL", 3)
        trie = PrefixTrie(
            pa.array(words, pa.string()), SuffixIndex(UnigramModel(scores))
        )
    actual = list(zip(trie.scores[trie.terminals], trie.counts[trie.terminals]))
    assert actual == [viterbi(word, scores) for word in words]


@pytest.mark.parametrize(
    ("byte_fallback", "tokens"), [(True, 1 + 2 + 3 + 4), (False, 4)]
)
def test_unknown_character_token_count_depends_on_byte_fallback(byte_fallback, tokens):
    actual = TokenCounter(UnigramModel({"a": -1.0}, byte_fallback)).count(
        pa.array(["bé漢🙂"])
    )
    assert actual.field("n_tokens").to_pylist() == [tokens]


def test_log_probabilities_match_sentencepiece_given_same_scores(model, tiny_data):
    model_bytes = read_vocabulary(resolve_tokenizer_path(jobs.PIECES_FILE))
    processor = SentencePieceProcessor(
        model_proto=model_bytes + UNIGRAM_MODEL_TYPE_BYTES
    )
    scores = {
        piece: processor.get_score(processor[piece.replace(" ", "▁")])
        for piece in model.scores
    }
    rows = read_stored_rows(tiny_data, "documents")[:40]
    words = sorted(
        {word for row in rows for word in row["text"].split() if word.isalpha()}
    )
    actual = TokenCounter(UnigramModel(scores, True, processor)).count(pa.array(words))
    # SentencePiece's 1-best fast path loses precision on this model's scores of -1e9.
    expected = [
        sum(map(processor.get_score, processor.nbest_encode_as_ids(w, 2)[0]))
        for w in words
    ]
    assert actual.field("log_probability").to_pylist() == pytest.approx(
        expected, rel=1e-6
    )


def test_counts_tokens_in_full_documents(spark, model, tiny_data):
    corpus_texts = [
        row["text"] for row in read_stored_rows(tiny_data, "documents")[:60]
    ]
    texts = [*corpus_texts, *EDGE_CASE_TEXTS]
    result_df = jobs.token_counts(spark, {"documents": make_documents(spark, texts)})
    counts = rows_of(result_df, "doc_id", "log_probability", "n_tokens")
    for text, (_, score, count) in zip(texts, counts, strict=True):
        normalized = model.normalizer.normalize(text or "").replace("▁", " ")
        assert (score, count) == pytest.approx(viterbi(normalized, model.scores))

    bpe_token_count = sum(map(len, model.normalizer.encode(corpus_texts)))
    assert sum(count for *_, count in counts[: len(corpus_texts)]) == pytest.approx(
        bpe_token_count, rel=0.03
    )
