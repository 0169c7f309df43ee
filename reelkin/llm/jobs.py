"""Jobs that run each corpus operator on its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm import corpus
from reelkin.llm.language import identify_language
from reelkin.llm.licence_templates import COMMON_NAMES
from reelkin.llm.licences import scan_licences
from reelkin.llm.pii.detection import find_personal_data
from reelkin.llm.pii.patterns import STANDARD_KINDS
from reelkin.llm.quality import score_quality
from reelkin.llm.simhash import find_near_duplicate_groups
from reelkin.llm.stages import MIN_QUALITY, pack_sequences
from reelkin.llm.tokens import bpe
from reelkin.llm.tokens.unigram import UnigramModel, count_tokens
from reelkin.llm.tokens.vocabularies import resolve_tokenizer_path
from reelkin.llm.vectors.near_duplicates import find_near_duplicate_vectors
from reelkin.llm.vectors.nearest import find_nearest_neighbours
from reelkin.sources.tables import Data, load

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"


def licence_report(spark: SparkSession, data: Data) -> DataFrame:
    """Report which licences each document names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe mentions of the
    MIT, Apache or General Public License by name. ``labels`` and ``score`` cover all templates.
    """
    matches = F.col("licences.matches")
    base_matches = F.filter(matches, lambda match: match.template < len(COMMON_NAMES))

    def format_labels(match_array: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(match_array["label"])), ",")

    return scan_licences(corpus.read_documents(spark, data)).select(
        "doc_id",
        "licences.n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def duplicate_embeddings(
    spark: SparkSession, data: Data, min_cosine: float = 0.98
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag which ones to keep."""
    return find_near_duplicate_vectors(load(spark, data, "embeddings"), min_cosine)


def quality_scores(
    spark: SparkSession, data: Data, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Train a quality model on a four-fifths split's positive labels and score every document."""
    documents = corpus.read_documents(spark, data)
    model = corpus.train_quality_model(documents, load(spark, data, "labels"))
    return score_quality(documents, model, output="score").select(
        "doc_id",
        corpus.is_quality_holdout().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data: Data) -> DataFrame:
    """Train on a two-thirds split's ``lang`` labels and predict every document's language."""
    documents = corpus.read_documents(spark, data)
    return identify_language(documents, corpus.train_language_model(documents)).select(
        "doc_id",
        corpus.is_language_holdout().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def duplicate_documents(spark: SparkSession, data: Data) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate cluster's minimum ID."""
    groups = find_near_duplicate_groups(corpus.read_documents(spark, data))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_report(spark: SparkSession, data: Data) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``.

    The counts and ``base_sha256`` cover only spans confirmed by a pattern and its checksum.
    """
    spans = F.col("personal_data")
    confirmed_spans = F.filter(spans, lambda span: span.confirmed)

    def count_confirmed(kind: str) -> Column:
        return F.size(F.filter(confirmed_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(span_array: Column) -> Column:
        parts = F.transform(
            span_array, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(corpus.read_documents(spark, data)).select(
        "doc_id",
        *(count_confirmed(kind).alias(f"n_{kind}") for kind in STANDARD_KINDS),
        F.sha2(format_spans(confirmed_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def encoding_digests(
    spark: SparkSession, data: Data, ranks: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash the token IDs and decoded text."""
    codec = bpe.BytePairCodec.from_file(ranks or resolve_tokenizer_path(RANKS_FILE))
    return bpe.round_trip(corpus.read_documents(spark, data), codec).select(
        "doc_id",
        bpe.id_count("tokens.ids").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data: Data, pieces: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model with a SentencePiece vocabulary."""
    model = UnigramModel.from_file(pieces or resolve_tokenizer_path(PIECES_FILE))
    return count_tokens(corpus.read_documents(spark, data), model).select(
        "doc_id", "counts.*"
    )


def sequence_manifest(spark: SparkSession, data: Data) -> DataFrame:
    """Pack all documents into sequences and list each with a checksum instead of its token IDs."""
    sequences = pack_sequences(spark, corpus.read_documents(spark, data), data)
    return sequences.drop("ids")


def similar_embeddings(
    spark: SparkSession, data: Data, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each ``vec_id`` divisible by ``every``."""
    embeddings = load(spark, data, "embeddings")
    return find_nearest_neighbours(
        embeddings.where(F.col("vec_id") % every == 0), embeddings, k
    )
