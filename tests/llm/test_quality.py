"""Tests for the quality rules and classifier, using synthetic documents and held-out sample labels."""

import math
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    bag,
    create_corpus_df,
    junk,
    generate_text,
    query,
    load_sample_docs,
    with_conflicting_columns,
    write_corpus,
)
from wallwalk.llm import jobs
from wallwalk.llm.quality_classifier import (
    FourierMap,
    fit_quality_model,
    fit_isotonic_knots,
    score_quality,
)
from wallwalk.llm.quality_rules import (
    BASE_COUNTS,
    RULES,
    RiskBound,
    Rule,
    binomial_cdf,
    calibrate_rules,
    choose_cutoffs,
    apply_quality_rules,
)


def reference_counts(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    starts_by_ngram = {}
    for start in range(len(words) - 7):
        starts_by_ngram.setdefault(tuple(words[start : start + 8]), []).append(start)
    n_repeated_words = len(
        {
            start + i
            for starts in starts_by_ngram.values()
            if len(starts) > 1
            for start in starts
            for i in range(8)
        }
    )
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeated_words,
        base_failed,
    )


def test_only_base_rules_apply_without_labels_and_counts_match_reference(
    spark, small_dir
):
    ngram = "a b c d e f g h"
    boundary_texts = [
        generate_text(5, 19),
        generate_text(5, 20),
        *(f"{ngram} {ngram} x {ngram} {generate_text(6, n)}" for n in (54, 55)),
    ]
    rows = [*EDGE_CASE_DOCS, *enumerate(boundary_texts), *load_sample_docs(small_dir)]
    docs = with_conflicting_columns(
        create_corpus_df(spark, "documents", rows),
        "kept",
        "n_words",
        "quality",
        "is_good",
    )
    result_df = apply_quality_rules(
        docs, calibrate_rules(docs, create_corpus_df(spark, "labels", []))
    )
    expected = [
        (doc_id, *reference_counts(text), not reference_counts(text)[-1], "extra")
        for doc_id, text in rows
    ]
    assert bag(
        result_df.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "_verdict")
    ) == bag(expected)
    assert [reference_counts(text)[-1] for text in boundary_texts] == [
        True,
        False,
        True,
        False,
    ]


def test_calibrates_cutoffs_per_stratum_and_pools_small_strata(spark):
    """Symbols are normal in the synthetic language ``table`` but indicate low quality in all other languages."""
    langs = ["plain"] * 150 + ["table"] * 150 + [None, "rare", "scarce"] * 45
    rows = [
        (i, junk(4 * i) if lang == "table" or i % 10 == 0 else generate_text(i), lang)
        for i, lang in enumerate(langs)
    ]
    labels = [(i, int(lang == "table" or i % 10 > 0)) for i, lang in enumerate(langs)]
    labels += [labels[1], (2, None), (None, 1), (3, 0)]
    calibration = calibrate_rules(
        create_corpus_df(spark, "documents", rows + rows[:5]),
        create_corpus_df(spark, "labels", labels),
    )
    strata = calibration.table.collect()
    assert {row.stratum: row.n_good for row in strata} == {
        '["plain"]': 134,
        '["table"]': 150,
        None: 121,
    }
    assert all(row.p_value <= 0.05 / 3 for row in strata)

    unseen_rows = [
        (None, text, lang)
        for lang in ("plain", "table", None, "new")
        for text in (generate_text(999), junk(4000))
    ]
    result_df = apply_quality_rules(
        create_corpus_df(spark, "documents", unseen_rows), calibration
    )
    assert bag(
        result_df.where("NOT kept").select("lang", F.col("failed_rules")[0])
    ) == bag((lang, "symbols") for lang in ("plain", None, "new"))


def test_cutoffs_respect_risk_bound_even_when_stricter_ones_reject_more_bad_docs():
    """The metric is uniform on [0, 1] for good documents, so a cutoff c has a true false rejection rate of 1 - c."""
    rng = np.random.default_rng(0)
    rule = Rule("symbols", 0.999, 0.8)
    risks = []
    for _ in range(300):
        metric_values = np.append(rng.random(400), rng.uniform(0.8, 1, 400))
        levels = (metric_values[:, None] <= rule.ladder()).sum(axis=1)
        counts = (
            pd.DataFrame({"is_good": np.arange(800) < 400, "level": levels})
            .value_counts()
            .reset_index()
        )
        histogram = pd.concat(
            [counts.assign(rule=rule_index, stratum="all") for rule_index in (0, 1)]
        )
        risks.append(
            1 - choose_cutoffs(histogram, [rule], allowed=0.1, error=0.05).cutoffs[0][0]
        )
    assert np.mean(np.array(risks) > 0.1) <= 0.05 and np.median(risks) > 0.06


@pytest.mark.parametrize(("n", "p"), [(1, 0.5), (59, 0.05), (400, 0.3)])
def test_binomial_cdf_matches_reference(n, p):
    expected = np.cumsum(
        [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
    )
    np.testing.assert_allclose(
        [binomial_cdf(k, n, p) for k in range(n + 1)], expected, rtol=1e-9
    )
    assert RiskBound().labels_needed(1) == 59 and all(
        rule.lenient > rule.strict for rule in RULES
    )


def test_calibrated_rules_generalize_to_held_out_labels(spark, medium_dir):
    docs, labels = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    result_df = apply_quality_rules(
        docs, calibrate_rules(docs, labels.where("doc_id % 2 = 0"), strata=[])
    )
    held_out_df = result_df.where("NOT base_failed").join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    pass_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] >= 0.95 and pass_rate_by_label[0] <= 0.1


def test_classifier_is_accurate_and_calibrated_on_held_out_labels(spark, medium_dir):
    scores = jobs.quality_scores(spark, medium_dir).toArrow().to_pandas()
    assert (
        scores.held_out
        == [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id]
    ).all()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    held_out = scores[scores.held_out].merge(
        query(medium_dir, "FROM labels").to_pandas()
    )
    assert (held_out.predicted == held_out.quality).mean() > 0.97
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02


def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, tmp_path_factory
):
    rng = random.Random(0)
    docs = [(i, generate_text(i) if i % 3 else junk(i)) for i in range(90)]
    labels = [(i, int(i % 3 > 0 and rng.random() < 0.8)) for i in range(90)]
    flipped_labels = [
        (i, quality if zlib.crc32(b"%d" % i) % 5 else 1 - quality)
        for i, quality in labels
    ]
    docs_with_metadata = [(*doc, "de", "wiki") for doc in docs]
    variants = (
        {"documents": docs, "labels": labels},
        {"documents": docs_with_metadata, "labels": flipped_labels},
    )
    data_dirs = (
        write_corpus(tmp_path_factory.mktemp("corpus"), **tables) for tables in variants
    )
    baseline_scores, variant_scores = (
        dict(jobs.quality_scores(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in data_dirs
    )
    assert (
        baseline_scores == pytest.approx(variant_scores)
        and len(set(baseline_scores.values())) > 2
    )


@pytest.mark.parametrize(
    ("labels", "allowed"),
    [
        ([], {1.0}),
        ([(3, 0), (4, 0), (5, None)], {0.0}),
        ([(i, int(i > 5)) for i in range(12)], None),
    ],
    ids=["no labels", "one kind", "both kinds"],
)
def test_scores_every_edge_case_row(spark, labels, allowed):
    docs = with_conflicting_columns(
        create_corpus_df(spark, "documents", EDGE_CASE_DOCS), "score"
    )
    rows = score_quality(
        docs, fit_quality_model(docs, create_corpus_df(spark, "labels", labels))
    ).collect()
    scores = {(row.text or "", round(row.score, 9)) for row in rows}
    assert len(rows) == len(EDGE_CASE_DOCS) and len(scores) == len(
        {text or "" for _, text in EDGE_CASE_DOCS}
    )
    assert all(score in allowed if allowed else 0 <= score <= 1 for _, score in scores)


def test_fourier_features_approximate_gaussian_kernel():
    bandwidths = np.array([1.0, 3.0])
    points = np.random.default_rng(1).normal(size=(20, 2))
    features = FourierMap.drawn(bandwidths, 20_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_isotonic_calibration_pools_non_monotonic_bins():
    assert fit_isotonic_knots([(1, 0, 0), (1, 1, 1), (3, 6, 0), (2, 6, 2)]) == (
        [0, 1, 2, 3],
        [0, 0.25, 0.25, 1],
    )
