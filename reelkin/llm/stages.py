"""Pipeline stages that turn raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
but the last return documents with the same columns as their input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm import corpus
from reelkin.llm.language import UNDETERMINED, identify_language
from reelkin.llm.pii.detection import redact_personal_data
from reelkin.llm.quality import score_quality
from reelkin.llm.simhash import drop_near_duplicates
from reelkin.llm.tokens.packing import JsonTokenizer, pack
from reelkin.llm.tokens.vocabularies import resolve_tokenizer_path
from reelkin.sources.tables import Data, load

MIN_LANGUAGE_SCORE, MIN_QUALITY = 0.65, 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: Data
) -> DataFrame:
    """Drop documents with no letters or a low-confidence language prediction.

    The model is trained on the documents' ``lang`` labels. If there are none, all rows are dropped.
    """
    scored_df = identify_language(
        _wrap_in_struct(docs), corpus.train_language_model(docs), "row.text"
    )
    is_known = F.col("language.lang") != UNDETERMINED
    return scored_df.where(
        is_known & (F.col("language.score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: Data) -> DataFrame:
    """Drop blank and low-quality documents, using a model trained on the ``labels`` positives."""
    model = corpus.train_quality_model(docs, load(spark, sf_dir, "labels"))
    scored_df = score_quality(_wrap_in_struct(docs), model, "row.text")
    return scored_df.where(F.col("quality") >= MIN_QUALITY).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: Data
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: Data) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for texts that changed."""
    masked_df = redact_personal_data(
        _wrap_in_struct(docs), text="row.text", output="masked"
    )
    row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        is_changed = F.col("masked") != F.col("row.text")
        n_chars = F.when(is_changed, F.length("masked")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return masked_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: Data) -> DataFrame:
    """Split the documents' token ids into sequences with power-of-two lengths up to 1024.

    Each sequence contains a single document chunk, so ``offset`` is always 0.
    """
    sequences = pack(
        docs, JsonTokenizer(resolve_tokenizer_path(TOKENIZER_FILE)), END_OF_DOCUMENT
    )
    return sequences.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("bigint").alias("offset"),
        "slot",
        "ids",
    )


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in a struct to avoid name collisions with columns that operators add."""
    return docs.select(F.struct("*").alias("row"))
