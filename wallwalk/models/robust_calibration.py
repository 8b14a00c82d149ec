"""Robust regression of each robot's calibration line, minimizing Huber loss to limit the influence of outliers.

In each iteration Spark aggregates a robot's measurements into a bounded number of cells, binned by distance and by
residual under the current line. No cell mixes inliers with outliers, and each is represented by two moment-matched
points, so the surrogate loss has exactly the true gradient and Hessian at that line. Its minimum, found by Newton's
method within a task, is the next line. A robot has converged when its line already minimizes the surrogate loss, and
therefore the true loss.
"""

import bisect
import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.numeric import clamp
from wallwalk.models.calibration import residual, filter_valid_samples
from wallwalk.operators.joins import join_facts
from wallwalk.session import new_scratch_path, task_count
from wallwalk.sources.versions import stored

# Beyond this residual, the loss grows linearly rather than quadratically.
HUBER_DELTA = 50.0

_DISTANCE_CELLS = 16
# Outliers have zero curvature. A small positive value keeps the Newton step defined when there are too few inliers.
_OUTLIER_CURVATURE = 1e-9
_MIN_IMPROVEMENT = 1e-9
_SETTLED_GAIN, _ROUNDING = 1e-6, 1e-14

# cal_a and cal_b are the next candidate line. best_a, best_b and loss describe the best line evaluated so far.
_FIT_STATE_SCHEMA = (
    "robot_id bigint, nearest double, farthest double, cal_a double, cal_b double, best_a double, best_b double, "
    "loss double, n bigint, settled boolean"
)


def fit_huber(samples: DataFrame) -> DataFrame:
    """Return the best-fit line and its ``loss`` for each robot with samples at two or more distances."""
    spark = samples.sparkSession
    points = filter_valid_samples(samples).select("robot_id", "true_cm", "ir")
    active_fits = (
        points.groupBy("robot_id")
        .agg(
            F.min("true_cm").alias("nearest"),
            F.max("true_cm").alias("farthest"),
            F.avg("ir").alias("cal_a"),
        )
        .filter("nearest < farthest")
        .selectExpr(
            "*",
            "0D AS cal_b",
            "cal_a AS best_a",
            "0D AS best_b",
            "double('inf') AS loss",
        )
    )
    scratch_dir = new_scratch_path(spark, "robust-lines")
    converged_fits = []
    for iteration in itertools.count():
        cells = _aggregate_cell_moments(points, active_fits).repartition(
            task_count(spark), "robot_id"
        )
        fit_state = stored(
            cells.groupBy("robot_id").applyInArrow(_update_line_fit, _FIT_STATE_SCHEMA),
            f"{scratch_dir}/{iteration}",
        )
        converged_fits.append(fit_state.filter("settled"))
        active_fits = fit_state.filter("NOT settled").drop("n", "settled")
        if active_fits.isEmpty():
            break
    return reduce(DataFrame.union, converged_fits).selectExpr(
        "robot_id", "n", "best_a AS cal_a", "best_b AS cal_b", "loss"
    )


def _aggregate_cell_moments(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Compute each cell's moments and exact loss. Bins are narrowest near the inlier/outlier threshold."""
    error = residual()
    clipped_error = clamp(residual(), -HUBER_DELTA, HUBER_DELTA)
    cell_key = F.struct(
        F.width_bucket("true_cm", "nearest", "farthest", F.lit(_DISTANCE_CELLS)),
        error > 0,
        F.floor(8 * clamp(F.asinh(8 * (F.abs(error) - HUBER_DELTA)), -50, 50)),
    )
    # Group by a struct: with the plain join key, Spark would skip the next shuffle and keep a skewed robot in one task.
    grouped = join_facts(points, fits, "robot_id").groupBy(
        F.struct(*fits.columns).alias("line"), cell_key.alias("cell")
    )
    return grouped.agg(
        F.count("*").alias("n"),
        F.avg("true_cm").alias("x"),
        F.avg("ir").alias("y"),
        F.stddev_pop("true_cm").alias("dx"),
        F.zeroifnull(
            F.try_divide(F.covar_pop("true_cm", "ir"), F.stddev_pop("true_cm"))
        ).alias("dy"),
        F.sum(clipped_error * (error - clipped_error / 2)).alias("loss"),
    ).select("line.robot_id", "line", "n", "x", "y", "dx", "dy", "loss")


def _update_line_fit(cells: pa.Table) -> pa.Table:
    state = cells["line"][0].as_py()
    cells = cells.sort_by([("x", "ascending"), ("y", "ascending")])
    n, x, y, dx, dy, losses = (
        cells[name].to_numpy() for name in ("n", "x", "y", "dx", "dy", "loss")
    )
    current_line, best_line = np.array(
        [[state["cal_a"], state["cal_b"]], [state["best_a"], state["best_b"]]]
    )
    loss = losses.sum()
    tolerance = _SETTLED_GAIN + _ROUNDING * losses.sum()
    if loss < state["loss"]:
        x = np.append(x - dx, x + dx)
        y = np.append(y - dy, y + dy)
        weights = np.append(n, n) / 2
        *next_line, min_loss = _fit_in_memory(x, y, weights)
        best_line = current_line
        gain = (
            _huber_loss(y - current_line[0] - current_line[1] * x, weights) - min_loss
        )
    else:
        # The step overshot, so backtrack. The loss is convex, so a short enough step still reduces it.
        next_line = (current_line + best_line) / 2
        gain = loss - state["loss"]
        loss = state["loss"]
    state |= dict(zip(("cal_a", "cal_b", "best_a", "best_b"), (*next_line, *best_line)))
    return pa.Table.from_pylist(
        [state | {"loss": loss, "n": n.sum(), "settled": not gain > tolerance}]
    )


def _huber_loss(residuals: np.ndarray, weights: np.ndarray) -> float:
    clipped_residuals = residuals.clip(-HUBER_DELTA, HUBER_DELTA)
    return weights @ (clipped_residuals * (residuals - clipped_residuals / 2))


def _fit_in_memory(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    centre, scale = x.mean(), x.std() or 1.0
    design = np.column_stack([np.ones_like(x), (x - centre) / scale])
    coefficients = np.array([np.median(y), 0.0])
    loss = np.inf
    while True:
        residuals = y - design @ coefficients
        clipped_residuals = residuals.clip(-HUBER_DELTA, HUBER_DELTA)
        loss, previous_loss = _huber_loss(residuals, weights), loss
        if not previous_loss - loss > _MIN_IMPROVEMENT:
            return (
                coefficients[0] - coefficients[1] * centre / scale,
                coefficients[1] / scale,
                loss,
            )
        curvature = weights * np.where(
            np.abs(residuals) <= HUBER_DELTA, 1.0, _OUTLIER_CURVATURE
        )
        step = np.linalg.lstsq(
            design.T * curvature @ design, design.T @ (weights * clipped_residuals)
        )[0]
        coefficients = coefficients + step * _exact_line_search(
            residuals, design @ step, weights
        )


def _exact_line_search(
    residuals: np.ndarray, direction: np.ndarray, weights: np.ndarray
) -> float:
    """Return the step size that minimizes the loss. Its derivative is linear between Huber threshold crossings."""

    def loss_derivative(step_size: float) -> float:
        return -(weights * direction) @ (residuals - step_size * direction).clip(
            -HUBER_DELTA, HUBER_DELTA
        )

    nonzero_mask = direction != 0
    if not nonzero_mask.any():
        return 0.0
    breakpoints = np.sort(
        (
            (residuals[nonzero_mask] + [[-HUBER_DELTA], [HUBER_DELTA]])
            / direction[nonzero_mask]
        ).ravel()
    )
    upper_index = bisect.bisect_left(
        breakpoints, 0.0, lo=1, hi=len(breakpoints) - 1, key=loss_derivative
    )
    bracket = breakpoints[upper_index - 1 : upper_index + 1]
    return float(
        np.interp(0.0, [loss_derivative(step_size) for step_size in bracket], bracket)
    )
