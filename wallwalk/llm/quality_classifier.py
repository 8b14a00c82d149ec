"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition reduces its labelled
rows to the normal equations, whose size depends only on the number of features, and their sum is solved once.
Isotonic regression on leave-one-out scores, which ridge regression gives in closed form, turns scores into
probabilities. All labelled rows are used for both steps.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.numeric import clamp
from wallwalk.llm.frames import unique_column_name
from wallwalk.llm.text_stats import MEASURES, labelled_counts, text_counts

MIN_SCORE = 0.3

_N_FEATURES = len(MEASURES) + 2
_SCORE_BINS = 500
# Floor on the standard deviation, so a near-constant training feature does not turn every other text into an outlier.
_MIN_SPREAD = 0.1


@dataclass(frozen=True)
class KernelRidge:
    """Model hyperparameters. ``bandwidth`` is the kernel width in standard deviations of the text statistics."""

    n_features: int = 384
    bandwidth: float = 3.0
    ridge: float = 0.03
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.n_features, self.bandwidth, self.ridge) <= 0:
            raise ValueError("n_features, bandwidth and ridge must be positive")


class FourierMap(NamedTuple):
    """Random Fourier features whose dot product approximates the Gaussian kernel of two rows of statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def drawn(cls, bandwidths: np.ndarray, n_features: int, seed: int) -> "FourierMap":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


class QualityModel(NamedTuple):
    """A fitted model. The ridge score is a deviation from the class prior, and ``knots`` map it to a probability."""

    features: FourierMap
    weights: np.ndarray
    knots: tuple[Sequence[float], Sequence[float]]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good quality."""

        @F.arrow_udf("double")
        def predict_proba(counts: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(_build_features(counts)) @ self.weights, *self.knots
                )
            )

        return predict_proba(text_counts(text))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, params: KernelRidge = KernelRidge()
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` from the text alone.

    Null and conflicting labels are ignored, and duplicate rows count once. If only one class is present, the model
    predicts that class for every text. With no labels, it scores every text as 1.
    """
    train_df = labelled_counts(docs, labels).select(
        "counts", F.col("is_good").cast("double").alias("label")
    )
    n_rows, n_good, sums, squared_sums = _tree_aggregate(train_df, _compute_moments)
    if not n_rows[0]:
        return QualityModel(
            FourierMap.drawn(np.ones(len(sums)), 1, params.seed),
            np.zeros(1),
            ([0.0], [1.0]),
        )
    prior = n_good[0] / n_rows[0]
    variances = squared_sums / n_rows - (sums / n_rows) ** 2
    bandwidths = params.bandwidth * np.sqrt(np.maximum(variances, _MIN_SPREAD**2))
    feature_map = FourierMap.drawn(bandwidths, params.n_features, params.seed)

    def compute_normal_equations(
        statistics: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        features = feature_map(statistics)
        return features.T @ np.column_stack((features, labels - prior))

    equations = _tree_aggregate(train_df, compute_normal_equations)
    inverse = np.linalg.inv(
        equations[:, :-1] + params.ridge * np.eye(params.n_features)
    )
    weights = inverse @ equations[:, -1]

    @F.arrow_udf("double")
    def leave_one_out_score(counts: pa.Array, label: pa.Array) -> pa.Array:
        features = feature_map(_build_features(counts))
        leverage = (features @ inverse * features).sum(axis=1)
        return pa.array(
            (features @ weights - leverage * (label.to_numpy() - prior))
            / (1 - leverage)
        )

    scores = train_df.withColumn(
        "score", clamp(leave_one_out_score("counts", "label"), -2, 2)
    )
    bins = scores.groupBy(F.floor(F.col("score") * _SCORE_BINS / 4)).agg(
        F.count("*"), F.sum("score"), F.sum("label")
    )
    return QualityModel(
        feature_map,
        weights,
        fit_isotonic_knots([row[1:] for row in sorted(bins.collect())]),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``min_score``), replacing columns of those names.

    The score depends only on the full ``text``, so identical texts score the same and a null text scores as an empty
    one. Every row is scored, including duplicates. Empty input returns an empty result.
    """
    scored_df = docs.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that :func:`score_quality` predicts to be good, with the input columns unchanged."""
    score_col = unique_column_name(docs, "_score")
    return (
        docs.withColumn(score_col, model.score("text"))
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )


def fit_isotonic_knots(
    bins: Sequence[tuple[int, float, float]],
) -> tuple[list[float], list[float]]:
    """Run pool adjacent violators (PAVA) on bins ``(row count, score sum, label sum)`` in ascending score order.

    Returns the scores and probabilities of the interpolation knots: the first and last bin of each pool.
    """
    pools: list[tuple[float, float, int, float]] = []
    for n_rows, score_sum, n_good in bins:
        first = last = score_sum / n_rows
        while pools and pools[-1][3] * n_rows >= n_good * pools[-1][2]:
            first, _, prev_n_rows, prev_n_good = pools.pop()
            n_rows, n_good = n_rows + prev_n_rows, n_good + prev_n_good
        pools.append((first, last, n_rows, n_good))
    knots = {
        score: n_good / n_rows
        for first, last, n_rows, n_good in pools
        for score in (first, last)
    }
    return list(knots), list(knots.values())


def _build_features(counts: pa.StructArray) -> np.ndarray:
    """Build the feature matrix. Square roots reduce skew, and a second length feature distinguishes short texts."""
    columns = {
        field.name: column.to_numpy()
        for field, column in zip(counts.type, counts.flatten())
    }
    measures = (
        np.sqrt(columns[num] / np.maximum(columns[denom], 1))
        for num, denom in MEASURES.values()
    )
    return np.column_stack(
        (np.log1p(columns["n_words"]), 20 / (20 + columns["n_words"]), *measures)
    )


def _compute_moments(statistics: np.ndarray, labels: np.ndarray) -> np.ndarray:
    sums = (
        len(labels),
        labels.sum(),
        statistics.sum(axis=0),
        (statistics**2).sum(axis=0),
    )
    return np.stack(np.broadcast_arrays(*sums))


def _tree_aggregate(
    df: DataFrame, agg_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``agg_fn(statistics, labels)`` within each partition, then combine the results with ``treeAggregate``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (
                agg_fn(_build_features(batch["counts"]), batch["label"].to_numpy())
                for batch in batches
            ),
            zero,
        )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    zero = agg_fn(np.zeros((0, _N_FEATURES)), np.zeros(0))
    partial_sums = df.mapInArrow(sum_partition, "sums binary").rdd.map(
        lambda row: np.frombuffer(row.sums)
    )
    return partial_sums.treeAggregate(zero.ravel(), np.add, np.add, depth=3).reshape(
        zero.shape
    )
