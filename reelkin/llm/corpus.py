"""Input tables and train/holdout splits for the corpus jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.language import LanguageModel, fit_language_model
from reelkin.llm.quality import QualityModel, fit_quality_model
from reelkin.operators.layout import MEGABYTE, repartition_across_cores
from reelkin.sources.tables import Data, load


def read_documents(spark: SparkSession, data: Data) -> DataFrame:
    """Read the documents, repartitioning if the input is too small to use all cores."""
    return repartition_across_cores(
        load(spark, data, "documents"), bytes_per_core=4 * MEGABYTE
    )


def is_language_holdout() -> Column:
    """Return a predicate for the third of documents held out from language model training."""
    return _fold_id(3).eqNullSafe(1)


def is_quality_holdout() -> Column:
    """Return a predicate for the fifth of documents held out from quality model training."""
    return _fold_id(5).eqNullSafe(0)


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Fit the language identification model on the training split, using ``lang`` as the label."""
    return fit_language_model(documents.where(~is_language_holdout()))


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model on the training split, using ``quality == 1`` labels as positives."""
    positive_ids = labels.where((F.col("quality") == 1) & ~is_quality_holdout()).select(
        "doc_id"
    )
    return fit_quality_model(documents.where(~is_quality_holdout()), positive_ids)


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
