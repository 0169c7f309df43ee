"""Small test corpora. All texts, including any PII in them, are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "x",
    "123 456",
    "\x00 nul \x00",
    "ÉCOLE İstanbul ß ǅ K",
    "漢字だけの文章です。改行も\n空白もない",
    "emoji 👩‍👩‍👧 and no break\u0085spaces\x1c",
    "it's 'tis we'll they'RE ''s  'd\n\n've ",
    "<|endoftext|> is only text here",
    "a" * 30_000,
    "word " * 20_000,
]
# Column names that the operators add or use internally.
CLASHING_NAMES = (
    "row identity node count score quality language masked tokens counts licences personal_data"
    " fingerprint component_id length start ids task rank cell group vector id digest _salt _key"
).split()

_SYLLABLES = {
    "en": "th the ing er an wh sh ly ou ea ed".split(),
    "de": "sch ung ein ber keit ü ß ge ver ch ö".split(),
    "es": "ción os ñ ado ue rr ll ía mente as".split(),
}


def prose(draw: random.Random, words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words from the given language's syllables."""
    sentences = []
    while words > 0:
        length = min(words, draw.randint(4, 14))
        syllable_counts = draw.choices((1, 1, 2, 3), k=length)
        sentence = " ".join(
            "".join(draw.choices(_SYLLABLES[lang], k=n)) for n in syllable_counts
        )
        sentences.append(sentence.capitalize() + ".")
        words -= length
    return " ".join(sentences)


def junk(draw: random.Random, words: int) -> str:
    """Generate low-quality text by applying a random web spam pattern to synthetic prose."""
    tokens = prose(draw, words).split()
    return draw.choice(
        [
            " | ".join(tokens),
            " ".join(token.upper() + "!!" for token in tokens),
            " ".join(token + draw.choice("#$%") * 3 for token in tokens),
            " ".join(tokens[:1] * words),
        ]
    )


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None, langs=None
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions. IDs default to 0, 1, 2, ..."""
    ids, langs = ids or range(len(texts)), langs or ["en"] * len(texts)
    rows = [(*row, "web", len(row[1] or "")) for row in zip(ids, texts, langs)]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def make_embeddings(spark: SparkSession, vectors, labels=None, ids=None) -> DataFrame:
    """Build an embeddings DataFrame with up to three partitions. IDs default to 0, 1, 2, ..."""
    ids = ids or range(len(vectors))
    labels = labels or [0] * len(vectors)
    return spark.createDataFrame(
        list(zip(ids, vectors, labels)), EMBEDDINGS_SCHEMA
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CLASHING_NAMES``."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def label_connected_components(num_nodes: int, edges) -> list[int]:
    """Label each node with the minimum node ID in its connected component, using union-find."""
    parent = list(range(num_nodes))

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find(a), find(b)))
        parent[max_root] = min_root
    return [find(node) for node in range(num_nodes)]
