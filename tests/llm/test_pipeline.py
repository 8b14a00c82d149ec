"""Tests for the corpus pipeline on a synthetic corpus with known defects, and for every job on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    bag,
    create_corpus_df,
    junk,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from wallwalk.llm import frames
from wallwalk.llm.__main__ import JOBS, main
from wallwalk.llm.tables import read_corpus_table

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 25 + doc_id)) for doc_id in range(150)]
SHORT_DOCS = [(doc_id, generate_text(doc_id, 15)) for doc_id in range(200, 220)]
JUNK_DOCS = [(doc_id, junk(doc_id)) for doc_id in range(300, 360)]
DUPLICATE_DOCS = [(400, CLEAN_DOCS[10][1]), (401, CLEAN_DOCS[100][1] + " postscript")]
LABELS = [
    (doc_id, int(doc_id < 300))
    for doc_id, _ in CLEAN_DOCS + SHORT_DOCS + JUNK_DOCS
    if doc_id % 7
]


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=CLEAN_DOCS + SHORT_DOCS + JUNK_DOCS + DUPLICATE_DOCS,
        labels=LABELS,
    )


def ids(docs) -> set[int]:
    return {row[0] for row in (docs if isinstance(docs, list) else docs.collect())}


def test_each_stage_removes_expected_docs_with_broadcast_disabled(
    spark, planted_dir, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    docs = read_corpus_table(spark, planted_dir, "documents")
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES:
        output_df = frames.saved(stage(spark, docs, planted_dir), name)
        removed_ids.append(ids(docs) - ids(output_df))
        docs = output_df
    assert removed_ids == [ids(JUNK_DOCS), ids(SHORT_DOCS), {10}, {401}, set()]


def test_pipeline_packs_only_clean_documents(spark, planted_dir):
    assert ids(corpus_pipeline.run(spark, planted_dir)) == ids(CLEAN_DOCS) - {10} | {
        400
    }


def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, planted_dir
):
    rows = [(doc_id and doc_id + 1000, text) for doc_id, text in EDGE_CASE_DOCS]
    docs = with_conflicting_columns(
        create_corpus_df(spark, "documents", rows),
        "score",
        "kept",
        "component_id",
        "length",
    )
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(
            lambda stage: stage[1](spark, docs, planted_dir).collect(),
            corpus_pipeline.STAGES,
        )
    *filter_outputs, pieces = results
    assert all(bag(output_rows) <= bag(docs) for output_rows in filter_outputs)
    duplicate_ids_by_stage = [
        bag((row.doc_id,) for row in output_rows if row.text == generate_text(1))
        for output_rows in filter_outputs
    ]
    all_duplicate_ids = bag([(1100,), (1101,), (1101,), (None,)])
    assert duplicate_ids_by_stage == [
        all_duplicate_ids,
        all_duplicate_ids,
        bag([(1101,)]),
        bag([(1100,), (None,)]),
    ]
    assert sum(piece.piece == 0 for piece in pieces) == len(rows)


def test_pipeline_and_all_jobs_handle_empty_tables(spark, empty_corpus):
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(
            lambda job: job(spark, empty_corpus).collect(),
            [corpus_pipeline.run, *JOBS.values()],
        )
    assert list(results) == [[]] * 10


def test_results_are_unchanged_after_shuffle_output_loss(spark, planted_dir):
    results = [
        JOBS[name](spark, planted_dir) for name in ("exact_duplicates", "packed_pieces")
    ]
    expected = list(map(bag, results))
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert list(map(bag, results)) == expected


def test_cli_runs_job(spark, planted_dir, out):
    main(["packed_pieces", planted_dir, "--tokens", "64", "--save", out])
    assert spark.read.parquet(out).agg({"length": "max"}).first()[0] == 64
