import hashlib

import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    bag,
    create_corpus_df,
    generate_text,
    query,
    with_conflicting_columns,
)
from wallwalk.llm import exact_dedup, jobs, sql
from wallwalk.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_first_occurrences,
)
from wallwalk.session import overridden

# A third of the rows share the same text.
HIGH_DUPLICATE_DOCS = [
    *EDGE_CASE_DOCS,
    *(
        (doc_id, generate_text(doc_id % 3 and doc_id % 100, 20))
        for doc_id in range(200, 500)
    ),
]


@pytest.fixture
def spills(spark, monkeypatch):
    """Record which tables are spilled, using Arrow batches small enough to leave many representatives per text."""
    spilled_tables = []
    original_saved = exact_dedup.saved
    monkeypatch.setattr(
        exact_dedup,
        "saved",
        lambda df, purpose: spilled_tables.append(purpose)
        or original_saved(df, purpose),
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        yield spilled_tables


def test_duplicate_groups_are_exact_after_repeated_bucket_overflow(spark, spills):
    expected = []
    for text in {text or "" for _, text in HIGH_DUPLICATE_DOCS}:
        ids = sorted(
            (i for i, doc_text in HIGH_DUPLICATE_DOCS if (doc_text or "") == text),
            key=lambda i: -1 if i is None else i,
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[-1], len(ids), rank == len(ids), digest)
            for rank, doc_id in enumerate(ids, 1)
        ]
    docs = with_conflicting_columns(
        create_corpus_df(spark, "documents", HIGH_DUPLICATE_DOCS), "kept"
    )
    assert bag(exact_duplicate_groups(docs, bucket_bytes=1000)) == bag(expected)
    assert spills.count("dedup-spill") > 2


def test_deduplicated_rows_are_unchanged_after_multiple_spills(spark, spills):
    docs = with_conflicting_columns(
        create_corpus_df(spark, "documents", [*HIGH_DUPLICATE_DOCS, (900, None, "en")]),
        "a.b",
    )
    max_id_row_by_text = {
        row.text or "": row for row in docs.orderBy("doc_id").collect()
    }
    deduplicated_df = drop_exact_duplicates(docs, bucket_bytes=3000)
    assert deduplicated_df.dtypes == docs.dtypes and bag(deduplicated_df) == bag(
        max_id_row_by_text.values()
    )
    assert spills.count("dedup-spill") > 1


def test_find_first_occurrences_handles_hash_collisions():
    assert find_first_occurrences([b"a", b"b", b"a", b"", b"b"], [15] * 5).tolist() == [
        0,
        1,
        0,
        3,
        1,
    ]


def test_sample_duplicate_groups_match_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.exact_duplicates(spark, medium_dir),
        query(medium_dir, sql.EXACT_DUPLICATES),
    )
