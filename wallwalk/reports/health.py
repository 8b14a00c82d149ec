"""Data quality reports: stalled logs, counter resets, lost records and stuck sensors."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallwalk.functions.clock import MAX_DELAY_S, delay_us, seconds_to_micros
from wallwalk.functions.records import CHANNELS, valid_channel, is_kind
from wallwalk.operators.cleaning import select_deduplicated
from wallwalk.operators.features import counter_increment
from wallwalk.operators.joins import join_facts
from wallwalk.operators.median import exact_median
from wallwalk.operators.running import previous, running_min, with_running_aggregates
from wallwalk.operators.slices import Order, first_copy_mask, map_slices
from wallwalk.session import materialize

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_SEQ_ORDER = Order(axis="seq", ties=(), width=8192)
_STREAK_SCHEMA = (
    "run_id bigint, channel_no int, first_seq bigint, first_us bigint, last_us bigint, ir bigint, n bigint, "
    "opens_slice boolean, closes_slice boolean"
)


def compute_log_health(telemetry: DataFrame) -> DataFrame:
    """Compute each run's median and maximum time gap between rows, counter resets and total counter increments."""
    lag_columns = ("t_us", "bumps", "doors")
    lagged = with_running_aggregates(
        telemetry,
        {f"previous_{name}": previous(F.col(name)) for name in lag_columns},
        drop_repeats=True,
    )
    counts = {
        "bump_resets": F.count_if(F.col("bumps") < F.col("previous_bumps")),
        "door_resets": F.count_if(F.col("doors") < F.col("previous_doors")),
        "bumps_gained": F.zeroifnull(F.sum(counter_increment("bumps"))),
        "doors_gained": F.zeroifnull(F.sum(counter_increment("doors"))),
    }
    by_gap = lagged.groupBy(
        "run_id", (F.col("t_us") - F.col("previous_t_us")).alias("gap")
    )
    gaps = materialize(
        by_gap.agg(
            F.count("*").alias("rows"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    totals = gaps.groupBy("run_id").agg(
        F.max("gap").alias("max_gap_us"), *(F.sum(name).alias(name) for name in counts)
    )
    medians = exact_median(
        gaps, ["run_id"], "gap", "median_gap_us", weight=F.col("rows")
    )
    return totals.join(medians, "run_id", "left").select(
        "run_id", "median_gap_us", "max_gap_us", *counts
    )


def compute_delivery_stats(
    readings: DataFrame, max_delay_s: float = MAX_DELAY_S
) -> DataFrame:
    """Count the duplicate, lost, out-of-order and late records in each run."""
    arrivals = readings.select(
        "run_id", "seq", "received_at", delay_us().alias("delay_us")
    )
    lookahead_aggregates = {
        "first_of_rest": running_min(F.col("received_at"), backward=True),
        "next_seq": running_min(F.col("seq"), backward=True, inclusive=False),
    }
    # Duplicates are adjacent in seq order, so counting only the last copy avoids a distinct over all records.
    is_last_copy = ~F.col("next_seq").eqNullSafe(F.col("seq"))
    record_count = F.count_if(is_last_copy)
    return (
        with_running_aggregates(
            arrivals, lookahead_aggregates, _SEQ_ORDER.sized_for(arrivals)
        )
        .groupBy("run_id")
        .agg(
            record_count.alias("records"),
            (F.count("*") - record_count).alias("repeats"),
            (F.max("seq") - F.min("seq") + 1 - record_count).alias("lost"),
            F.count_if(
                is_last_copy & (F.col("first_of_rest") < F.col("received_at"))
            ).alias("overtaken"),
            F.count_if(
                is_last_copy & (F.col("delay_us") > seconds_to_micros(max_delay_s))
            ).alias("late"),
            F.max("delay_us").alias("max_delay_us"),
        )
    )


def find_stuck_ir_streaks(readings: DataFrame, min_length: int = 20) -> DataFrame:
    """Find streaks in which an IR channel reported the same value at least ``min_length`` times in a row.

    Streaks are first found within each slice. Only those at a slice boundary can continue into another slice, so
    only these (at most two per slice and channel) are shuffled into a per-run window and merged.
    """
    records = readings.filter(is_kind("ir")).select("run_id", "seq", "t_us", "sensors")
    partial_streaks = map_slices(
        records,
        partial(_find_streaks_within_slices, min_length=min_length),
        _STREAK_SCHEMA,
    )
    streak_window = Window.partitionBy("run_id", "channel_no", "alone").orderBy(
        "first_us", "first_seq"
    )
    is_continuation = F.col("opens_slice") & F.lag("ir").over(streak_window).eqNullSafe(
        F.col("ir")
    )
    return (
        partial_streaks.withColumn(
            "alone",
            F.when(~F.col("opens_slice") & ~F.col("closes_slice"), F.col("first_seq")),
        )
        .withColumn("head", F.when(~is_continuation, F.col("first_seq")))
        .withColumn("head", F.last("head", ignorenulls=True).over(streak_window))
        .groupBy(
            "run_id", "channel_no", "alone", F.col("head").alias("first_seq"), "ir"
        )
        .agg(
            F.min("first_us").alias("first_us"),
            F.max("last_us").alias("last_us"),
            F.sum("n").alias("n"),
        )
        .filter(F.col("n") >= min_length)
        .select("run_id", "channel_no", "first_seq", "first_us", "last_us", "ir", "n")
    )


def _find_streaks_within_slices(
    records: pa.Table, bounds: np.ndarray, min_length: int
) -> pa.Table:
    """Run-length encode each channel per slice, keeping streaks that reach ``min_length`` or a slice boundary."""
    run_ids, seqs, times = (
        records[name].to_numpy() for name in ("run_id", "seq", "t_us")
    )
    lengths = pc.list_value_length(records["sensors"]).fill_null(0).to_numpy()
    elements = pc.list_flatten(records["sensors"])
    row_idx = np.repeat(np.arange(len(records)), lengths)
    channel = (
        np.arange(len(row_idx)) - (np.cumsum(lengths) - lengths)[row_idx]
    ).astype(np.int32)

    valid_idx = np.flatnonzero(
        elements.is_valid().to_numpy() & first_copy_mask(seqs, bounds)[row_idx]
    )
    valid_idx = valid_idx[np.argsort(channel[valid_idx], kind="stable")]
    row_idx = row_idx[valid_idx]
    channel = channel[valid_idx]
    ir = elements.fill_null(0).to_numpy()[valid_idx]
    slice_no = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[row_idx]

    # The extra trailing flag is a sentinel that ends the last streak.
    is_new_slice, is_new_value = np.ones((2, len(valid_idx) + 1), dtype=bool)
    is_new_slice[1:-1] = (slice_no[1:] != slice_no[:-1]) | (channel[1:] != channel[:-1])
    is_new_value[1:-1] = ir[1:] != ir[:-1]
    streak_bounds = np.flatnonzero(is_new_slice | is_new_value)
    keep_mask = (
        (np.diff(streak_bounds) >= min_length)
        | is_new_slice[streak_bounds[:-1]]
        | is_new_slice[streak_bounds[1:]]
    )
    start = streak_bounds[:-1][keep_mask]
    stop = streak_bounds[1:][keep_mask]
    return pa.table(
        {
            "run_id": run_ids[row_idx[start]],
            "channel_no": channel[start],
            "first_seq": seqs[row_idx[start]],
            "first_us": times[row_idx[start]],
            "last_us": times[row_idx[stop - 1]],
            "ir": ir[start],
            "n": stop - start,
            "opens_slice": is_new_slice[start],
            "closes_slice": is_new_slice[stop],
        }
    )


def estimate_ir_quantiles(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each robot's three named IR channels using mergeable sketches."""
    values = select_deduplicated(
        readings.filter(is_kind("ir")),
        *(valid_channel(side).alias(side) for side in CHANNELS),
    )
    summaries = (
        F.struct(
            F.lit(side).alias("channel"),
            F.count(side).alias("n"),
            F.percentile_approx(
                side, list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for side in CHANNELS
    )
    return (
        join_facts(
            values,
            runs.filter(F.isnotnull("robot_id")).select("run_id", "robot_id"),
            "run_id",
        )
        .groupBy("robot_id")
        .agg(F.array(*summaries).alias("channels"))
        .select("robot_id", F.inline("channels"))
        .filter("n > 0")
        .select(
            "robot_id",
            "channel",
            "n",
            *(F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
