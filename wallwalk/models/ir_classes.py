"""Refit the IR class edges with one-dimensional k-means.

A single pass aggregates the readings into a fixed-size histogram with each bin's count, sum, minimum and maximum.
An iteration rescans the data only if a class edge splits a bin, which cannot happen for integer readings
within the sensor's range. The result is exact in both cases.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.classes import IR, IR_EDGES, BinEdge, discretize
from wallwalk.functions.numeric import finite
from wallwalk.operators.cleaning import select_deduplicated
from wallwalk.operators.grid import create_literal_df
from wallwalk.session import materialize

SENSOR_RANGE = 4096
_BINS_PER_UNIT = 10


def fit_ir_classes(telemetry: DataFrame, max_iterations: int = 100) -> DataFrame:
    """Run k-means from the default ``IR_EDGES`` and return each class's size, centroid and upper edge."""
    readings = select_deduplicated(
        telemetry.filter(finite("ir") & (F.col("ir") >= 0)), "ir"
    )
    value_counts = materialize(readings.groupBy("ir").count())
    _, histogram = _summarize_groups(
        value_counts, F.floor(F.least("ir", F.lit(SENSOR_RANGE)) * _BINS_PER_UNIT + 0.5)
    )

    edges = np.array([edge.value for edge in IR_EDGES], dtype=float)
    sizes, sums = _compute_class_totals(value_counts, histogram, edges)
    for _ in range(max_iterations):
        if not sizes.all():
            break
        centroids, prev_sizes = sums / sizes, sizes
        edges = (centroids[:-1] + centroids[1:]) / 2
        sizes, sums = _compute_class_totals(value_counts, histogram, edges)
        if np.array_equal(sizes, prev_sizes):
            break

    rows = [
        (label, int(size), total / size if size else None, edge)
        for label, size, total, edge in zip(
            IR.values, sizes.tolist(), sums.tolist(), [*edges.tolist(), None]
        )
    ]
    return create_literal_df(
        telemetry.sparkSession,
        rows,
        "ir_cat string, n bigint, centre double, upper_edge double",
    )


def _summarize_groups(
    value_counts: DataFrame, group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted group keys and each group's count, sum, minimum and maximum."""
    group_stats = value_counts.groupBy(group_key).agg(
        F.sum("count"), F.sum(F.col("count") * F.col("ir")), F.min("ir"), F.max("ir")
    )
    stats_array = np.array(sorted(group_stats.collect()), dtype=float).reshape(-1, 5)
    return stats_array[:, 0].astype(int), stats_array[:, 1:]


def _compute_class_totals(
    value_counts: DataFrame, bins: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    low, high = edges.tolist()
    classes, classes_at_max = (
        (bounds >= low).astype(int) + (bounds > high) for bounds in bins[:, 2:].T
    )
    if not np.array_equal(classes, classes_at_max):
        class_edges = (BinEdge(low, closed=False), BinEdge(high, closed=True))
        classes, bins = _summarize_groups(
            value_counts, discretize(F.col("ir"), class_edges, range(len(IR.values)))
        )
    sizes, sums = (
        np.bincount(classes, weights, len(IR.values)) for weights in bins[:, :2].T
    )
    return sizes, sums
