"""Test stages and jobs on injected bad records, edge cases, empty input and column collisions."""

from unittest.mock import Mock

import pytest

import corpus_pipeline
from reelkin import cli
from reelkin.llm import jobs
from reelkin.storage.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_embeddings,
    junk,
    prose,
    with_clashing_columns,
)
from tests.support import rows_of

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
JOB_SCHEMAS = {
    jobs.licence_report: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint,"
    " last_word bigint, base_labels string, labels string, score double",
    jobs.duplicate_embeddings: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    jobs.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.sequence_manifest: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint,"
    " doc_tokens bigint, sequence_id bigint, offset bigint, slot bigint",
    jobs.encoding_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string,"
    " decoded_sha256 string",
    jobs.duplicate_documents: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    jobs.token_counts: "doc_id bigint, n_pre_tokens bigint, n_tokens bigint,"
    " log_probability double",
    jobs.personal_data_report: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint,"
    " n_phone bigint, base_sha256 string, spans string",
    jobs.similar_embeddings: "query_id bigint, rank int, vec_id bigint, score double",
}


def make_inputs(spark, texts, vectors, labels, ids=None):
    tables = {
        "documents": make_documents(spark, texts, ids),
        "embeddings": make_embeddings(spark, vectors, ids=ids),
        "labels": spark.createDataFrame(labels, LABELS_SCHEMA).drop("toxic"),
    }
    return tables | {
        name: with_clashing_columns(tables[name]) for name in list(tables)[:2]
    }


@pytest.mark.parametrize("job", JOB_SCHEMAS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, job):
    result_df = job(spark, make_inputs(spark, [], [], []))
    assert ", ".join(map(" ".join, result_df.dtypes)) == JOB_SCHEMAS[job]
    assert result_df.collect() == []


@pytest.mark.parametrize("job", JOB_SCHEMAS, ids=lambda job: job.__name__)
def test_preserves_rows_with_null_or_duplicate_ids_and_column_collisions(spark, job):
    ids = [None, 20, 20, 3]
    vectors = [None, [1.0], [1.0], [2.0]]
    tables = make_inputs(
        spark, [None, "", "", "x"], vectors, [(3, 1, 0), (None, None, None)], ids
    )
    actual_ids = [row[0] for row in rows_of(job(spark, tables))]
    assert actual_ids == ([20] if job is jobs.similar_embeddings else [None, 3, 20, 20])


def test_each_stage_handles_bad_records_and_preserves_clean_documents(spark, draw):
    langs = ["en", "de", "es"] * 60
    clean_texts = [prose(draw, draw.randint(150, 600), lang) for lang in langs]
    # The email address and phone number are synthetic.
    pii_text = f"{prose(draw, 300)} Mail kim@example.com or +1 (555) 555-0100. {prose(draw, 300)}"
    bad_texts_by_stage = {
        "language_id": [None, "", "12 + 34 = 46"],
        "quality_classifier": [junk(draw, 200) for _ in range(30)],
        "simhash_near_dedup": [
            clean_texts[0],
            clean_texts[0],
            clean_texts[1].replace(". ", ".  ", 1),
        ],
    }
    texts = [*clean_texts, pii_text, *sum(bad_texts_by_stage.values(), [])]
    langs += ["en"] * (len(texts) - len(langs))
    docs_df = with_clashing_columns(make_documents(spark, texts, langs=langs))
    tables = {
        "labels": spark.createDataFrame(
            [(n, 1, 0) for n in range(0, 180, 2)], LABELS_SCHEMA
        )
    }
    original_rows = rows_of(docs_df)

    expected = original_rows
    num_retained = len(clean_texts) + 1
    for name, stage in corpus_pipeline.STAGES[:3]:
        filtered_df = materialize(stage(spark, docs_df, tables))
        expected = (
            expected[:num_retained]
            + expected[num_retained + len(bad_texts_by_stage[name]) :]
        )
        assert filtered_df.dtypes == docs_df.dtypes and rows_of(filtered_df) == expected
        docs_df = filtered_df

    (_, redact), (_, pack) = corpus_pipeline.STAGES[3:]
    redacted_df = materialize(redact(spark, docs_df, tables))
    *unchanged_rows, redacted_row = rows_of(redacted_df)
    expected_text = pii_text.replace("kim@example.com", "<EMAIL>").replace(
        "+1 (555) 555-0100", "<PHONE>"
    )
    assert (
        redacted_df.dtypes == docs_df.dtypes
        and unchanged_rows == original_rows[: len(clean_texts)]
    )
    assert redacted_row[:5] == (
        len(clean_texts),
        expected_text,
        "en",
        "web",
        len(expected_text),
    )
    assert {row.doc_id for row in pack(spark, redacted_df, tables).collect()} == set(
        range(num_retained)
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2], ids=["empty", "odd"])
def test_each_stage_handles_empty_and_edge_case_input(spark, texts):
    ids = [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    docs_df = make_documents(
        spark, texts, ids, langs=["en", None] * len(EDGE_CASE_TEXTS)
    )
    tables = {"labels": spark.createDataFrame([], LABELS_SCHEMA)}
    for _, stage in corpus_pipeline.STAGES:
        assert bool(stage(spark, docs_df, tables).collect()) == bool(texts)


def test_pipeline_resumes_and_packs_most_documents(spark, tiny_data, out, monkeypatch):
    *upstream_stages, final_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", upstream_stages)
    corpus_pipeline.run(spark, tiny_data, out)

    completed_stages = [
        (name, Mock(side_effect=AssertionError)) for name, _ in upstream_stages
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*completed_stages, final_stage])
    num_packed = (
        corpus_pipeline.run(spark, tiny_data, out).select("doc_id").distinct().count()
    )
    assert (
        0.6
        < num_packed / spark.read.parquet(f"{tiny_data}/documents.parquet").count()
        < 0.9
    )


def test_cli_discovers_and_runs_jobs(spark, tiny_data, out):
    argv = ["similar_embeddings", "--data", tiny_data, "--k", "3", "--save", out]
    assert cli.main(argv, modules=[jobs]) == 0
    assert rows_of(spark.read.parquet(out).select("rank").distinct()) == [
        (1,),
        (2,),
        (3,),
    ]
    assert set(cli.discover_jobs([jobs])) == set(JOB_SCHEMAS)
