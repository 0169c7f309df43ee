"""From raw documents to training sequences: filter, deduplicate, redact and pack."""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelkin.llm import corpus, stages
from reelkin.session import build_session
from reelkin.storage.output import Output
from reelkin.storage.scratch import temporary_tables

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("quality_classifier", stages.keep_good_quality),
    ("simhash_near_dedup", stages.keep_one_of_each_group),
    ("pii", stages.mask_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage is checkpointed as Parquet, so losing an executor recomputes at most part of one
    stage. By default, results are kept in the shared checkpoint directory for the session. If
    ``out`` is set, they are written there and a later run resumes after the last completed stage.
    """
    output = Output(spark, out)
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs, _ = output.table(name).load_or_compute(
                partial(stage, spark, docs, sf_dir)
            )
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="the folder for each stage's table")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data, arguments.out)
