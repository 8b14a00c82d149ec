"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    bag,
    create_corpus_df,
    generate_text,
    query,
    with_conflicting_columns,
)
from wallwalk.llm import jobs, sql
from wallwalk.llm.components import connected_components
from wallwalk.llm.frames import scratch_tables
from wallwalk.llm.jaccard import similar_pairs, similarity_classes
from wallwalk.llm.shingles import (
    Similarity,
    bitmap_signatures,
    blocking_keys,
    shingle_set,
)


def reference_shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def reference_similarity_classes(
    docs: list[tuple], similarity: Similarity
) -> list[tuple]:
    shingle_sets = [
        (doc_id, reference_shingle_set(text, similarity.shingle_words))
        for doc_id, text in docs
    ]
    root_by_id = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, a), (id_b, b) in itertools.combinations(shingle_sets, 2):
        if (
            a
            and None not in (id_a, id_b)
            and 100 * len(a & b) >= similarity.percent * len(a | b)
        ):
            min_root, max_root = sorted((root_by_id[id_a], root_by_id[id_b]))
            root_by_id = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in root_by_id.items()
            }
    return [
        (doc_id, len(shingles), root_by_id[doc_id]) for doc_id, shingles in shingle_sets
    ]


def generate_overlapping_docs() -> list[tuple]:
    """Generate copies with varying numbers of edits, a chain of overlapping excerpts, and texts sharing a passage."""
    rng = random.Random(0)
    original_words = generate_text(2, 130).split()
    long_text_words = generate_text(3, 200).split()
    texts = [" ".join(long_text_words[start : start + 70]) for start in range(0, 90, 3)]
    texts += [
        f"{generate_text(4, 60)} {generate_text(seed, rng.choice([1, 4, 30]))}"
        for seed in range(10, 50)
    ]
    for _ in range(70):
        edit_positions = rng.sample(range(len(original_words)), rng.randint(0, 5))
        texts.append(
            " ".join(
                f"edit{rng.randint(0, 1)}" if i in edit_positions else word
                for i, word in enumerate(original_words)
            )
        )
    rng.shuffle(texts)
    return list(enumerate(texts, 1000))


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)])
def test_similarity_classes_match_brute_force_on_edge_cases_and_across_tiles(
    spark, similarity
):
    docs = [*EDGE_CASE_DOCS, *generate_overlapping_docs(), (50, "b"), (51, "a")]
    result = similarity_classes(
        with_conflicting_columns(
            create_corpus_df(spark, "documents", docs), "component_id"
        ),
        similarity,
        block_docs=8,
    )
    assert bag(result) == bag(reference_similarity_classes(docs, similarity))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    min_id_by_set = {
        reference_shingle_set(text, 2): doc_id
        for doc_id, text in reversed(generate_overlapping_docs())
    }
    expected = [
        (*sorted((min_id_by_set[a], min_id_by_set[b])), len(a & b), len(a | b))
        for a, b in itertools.combinations(min_id_by_set, 2)
        if 100 * len(a & b) >= 40 * len(a | b)
    ]
    membership, pairs = similar_pairs(
        create_corpus_df(spark, "documents", generate_overlapping_docs()),
        Similarity(2, 40),
        block_docs=16,
    )
    assert bag(pairs) == bag(expected)
    assert bag(membership.drop("n_shingles")) == bag(
        (i, min_id_by_set[reference_shingle_set(text, 2)])
        for i, text in generate_overlapping_docs()
    )


def test_sample_similarity_classes_match_reference_sql(spark, small_dir):
    assert_same_rows(
        jobs.near_duplicate_classes(spark, small_dir),
        query(small_dir, sql.NEAR_DUPLICATE_CLASSES),
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(1, 300),
    st.sampled_from([30, 80, 90, 100]),
    st.floats(0, 1),
    st.integers(0, 10**6),
)
def test_sets_at_threshold_share_blocking_key_and_pass_bitmap_filter(
    n_common, percent, fraction_in_a, seed
):
    similarity = Similarity(1, percent)
    max_difference = similarity.max_difference(n_common)
    words = [b"%d.%d" % (seed, i) for i in range(n_common + max_difference)]
    n_only_in_a = round(fraction_in_a * max_difference)
    a = shingle_set(b" ".join(words[: n_common + n_only_in_a]), 1)
    b = shingle_set(b" ".join(words[n_only_in_a:]), 1)
    assert similarity.is_met(n_common, len(a) + len(b))
    assert set(blocking_keys(a, similarity)) & set(blocking_keys(b, similarity))
    assert (
        np.bitwise_count(np.bitwise_xor(*bitmap_signatures([a, b]))).sum()
        <= max_difference
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *itertools.pairwise(path),
        *((99, leaf) for leaf in range(60, 99)),
        (7, 7),
        (200, 200),
    ]
    with scratch_tables(spark, "components") as store:
        roots = dict(
            connected_components(spark.createDataFrame(edges), store).collect()
        )
    assert roots == dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        range(61, 100), 60
    )
