"""Evaluate the learned CPTs: drift, reliability, surprise, cross-validation and bootstrap standard errors."""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wallwalk.functions.classes import BUMP, WALL, BinEdge, discretize
from wallwalk.functions.clock import utc_week
from wallwalk.models.cpts import CELL_KEYS, fit_cpts, compute_joint_counts, sum_counts
from wallwalk.models.inference import (
    EVIDENCE_VARIABLES,
    SENSOR_TABLES,
    predict_door_probabilities,
    with_belief,
    with_surprise,
)
from wallwalk.operators.grid import complete_grid
from wallwalk.session import materialize, task_count

NUM_BELIEF_BINS = 10
MIN_PROBABILITY = 1e-6
MIN_DOOR_RUNS = 20


def _count_door_rows() -> Column:
    return F.sum(F.when(F.col("door"), F.col("n")).otherwise(0))


def _weighted_mean(value: Column | str) -> Column:
    """Return the mean of ``value`` weighted by the row count ``n``."""
    return F.sum(
        F.col("n") * (F.col(value) if isinstance(value, str) else value)
    ) / F.sum("n")


def compute_weekly_drift(features: DataFrame) -> DataFrame:
    """Compute each distribution's total variation distance from the previous week with data."""
    counts = compute_joint_counts(features, [utc_week("ts").alias("week_start")])
    week_window = Window.partitionBy(*CELL_KEYS).orderBy("week_start")
    return (
        fit_cpts(counts, SENSOR_TABLES, ["week_start"])
        .withColumns(
            {
                "previous_week": F.lag("week_start").over(week_window),
                "change": F.col("p") - F.lag("p").over(week_window),
            }
        )
        .groupBy("week_start", "cpt", "parents", "total", "previous_week")
        .agg((F.sum(F.abs("change")) / 2).alias("drift"))
    )


def compute_reliability_curve(features: DataFrame) -> DataFrame:
    """Bin rows by belief and compute the mean belief and observed door rate of each bin."""
    counts = materialize(compute_joint_counts(features))
    belief_bin = F.least(
        F.floor(F.col("belief") * NUM_BELIEF_BINS), F.lit(NUM_BELIEF_BINS - 1)
    ).cast("int")
    bin_stats = (
        with_belief(counts, fit_cpts(counts))
        .groupBy(belief_bin.alias("band"))
        .agg(
            F.sum("n").alias("total"),
            _count_door_rows().alias("door_rows"),
            _weighted_mean("belief").alias("mean_belief"),
            (_count_door_rows() / F.sum("n")).alias("door_share"),
        )
    )
    return complete_grid(
        bin_stats, {"band": range(NUM_BELIEF_BINS)}, zero=["total", "door_rows"]
    )


def compute_run_surprise(features: DataFrame) -> DataFrame:
    """Compute each run's mean and maximum surprise (negative log-likelihood) under a model fitted on all runs."""
    counts = materialize(compute_joint_counts(features, ["run_id"]))
    return (
        with_surprise(counts, fit_cpts(sum_counts(counts)))
        .groupBy("run_id")
        .agg(
            F.sum("n").alias("n_rows"),
            _weighted_mean("surprise").alias("mean_surprise"),
            F.max("surprise").alias("max_surprise"),
        )
    )


def cross_validate(features: DataFrame, num_folds: int = 5) -> DataFrame:
    """Compute the Brier score and log loss of three door predictors using k-fold cross-validation grouped by run."""
    counts = materialize(
        compute_joint_counts(
            features, [F.pmod("run_id", F.lit(num_folds)).cast("int").alias("fold")]
        )
    )
    training = counts.withColumn(
        "fold", F.explode(F.array_remove(F.lit(list(range(num_folds))), F.col("fold")))
    )
    predictions = predict_door_probabilities(
        fit_cpts(sum_counts(training, ["fold"]), by=["fold"]), ["fold"]
    )
    p_true_label = F.when(F.col("door"), F.col("p")).otherwise(1 - F.col("p"))
    return (
        counts.join(
            predictions, ["fold", *(variable.column for variable in EVIDENCE_VARIABLES)]
        )
        .unpivot(
            ["fold", "door", "n"], ["prior", "door_table", "network"], "method", "p"
        )
        .groupBy("fold", "method")
        .agg(
            F.sum("n").alias("n_rows"),
            _weighted_mean((F.col("p") - F.col("door").cast("double")) ** 2).alias(
                "brier"
            ),
            _weighted_mean(
                -F.log(F.greatest(p_true_label, F.lit(MIN_PROBABILITY)))
            ).alias("log_loss"),
        )
    )


def _poisson_weight(*seed_cols: str) -> Column:
    """Draw a Poisson(1) weight deterministically from the seed columns, so task retries give the same result."""
    max_weight = 12
    cdf = itertools.accumulate(
        1 / (math.e * math.factorial(k)) for k in range(max_weight)
    )
    uniform = F.xxhash64(*seed_cols) / 2.0**64 + 0.5
    return discretize(
        uniform, [BinEdge(p, closed=False) for p in cdf], range(max_weight + 1)
    )


def _array_stddev(values: Column) -> Column:
    """Return the sample standard deviation of an array.

    Unlike the built-in aggregate, this sums in a fixed order, so the floating-point result is deterministic.
    """
    deltas = F.transform(values, lambda value: value - values[0])
    total = F.aggregate(deltas, F.lit(0.0), lambda acc, delta: acc + delta)
    sum_squares = F.aggregate(
        deltas, F.lit(0.0), lambda acc, delta: acc + delta * delta
    )
    return F.when(
        F.size(values) > 1,
        F.sqrt((sum_squares - total * total / F.size(values)) / (F.size(values) - 1)),
    )


def bootstrap_door_rates(features: DataFrame, num_resamples: int = 400) -> DataFrame:
    """Estimate door rates with standard errors from a Poisson bootstrap over whole runs.

    Giving each run an independent Poisson weight approximates sampling runs with replacement and requires
    no coordination between tasks.
    """
    cell_keys = [BUMP.column, WALL.column]
    run_counts = materialize(
        features.groupBy("run_id", *cell_keys)
        .agg(F.count("*").alias("rows"), F.count_if("door").alias("doors"))
        .repartition(task_count(features.sparkSession), "run_id")
    )
    rates = run_counts.groupBy(*cell_keys).agg(
        F.count_if(F.col("doors") > 0).alias("door_runs"),
        (F.sum("doors") / F.sum("rows")).alias("p_door"),
    )
    weight = F.col("weight")
    std_errors = (
        run_counts.withColumn(
            "resample", F.explode(F.sequence(F.lit(1), F.lit(num_resamples)))
        )
        .withColumn("weight", _poisson_weight("run_id", "resample"))
        .groupBy(*cell_keys, "resample")
        .agg(
            F.try_divide(
                F.sum(weight * F.col("doors")), F.sum(weight * F.col("rows"))
            ).alias("rate")
        )
        .groupBy(*cell_keys)
        .agg(F.sort_array(F.collect_list("rate")).alias("rates"))
        .select(*cell_keys, _array_stddev(F.col("rates")).alias("std_error"))
    )
    has_enough_runs = F.col("door_runs") >= MIN_DOOR_RUNS
    estimates = rates.join(std_errors, cell_keys).withColumn(
        "std_error", F.when(has_enough_runs, F.col("std_error"))
    )
    return complete_grid(
        estimates,
        {BUMP.column: BUMP.values, WALL.column: WALL.values},
        zero=["door_runs"],
    )
