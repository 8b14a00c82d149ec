"""Operations on time intervals within a run, defined by ``run_id``, ``start_us`` and ``end_us``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.operators.running import running_max, with_running_aggregates
from wallwalk.operators.slices import Order

_INTERVAL_START_ORDER = Order(axis="start_us", ties=("end_us",))


def merge_intervals(
    intervals: DataFrame, *aggregates: Column, merge_touching: bool
) -> DataFrame:
    """Merge each group of overlapping intervals into one row, computing ``aggregates`` over the group.

    Intervals must not be empty. ``merge_touching`` also merges intervals where one starts exactly as another ends.
    """
    start = F.col("start_us")
    prev_max_end = F.col("_reach")
    with_max_end = with_running_aggregates(
        intervals,
        {"_reach": running_max(F.col("end_us"), inclusive=False)},
        _INTERVAL_START_ORDER,
    )
    is_group_start = prev_max_end.isNull() | (
        start > prev_max_end if merge_touching else start >= prev_max_end
    )
    return (
        with_running_aggregates(
            with_max_end,
            {"_stretch": running_max(F.when(is_group_start, start))},
            _INTERVAL_START_ORDER,
        )
        .groupBy("run_id", F.col("_stretch").alias("start_us"))
        .agg(F.max("end_us").alias("end_us"), *aggregates)
    )


def flag_covered(
    points: DataFrame,
    intervals: DataFrame,
    flag_col: str,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_col``, which is true if a row's ``t_us`` lies in any interval of its run, bounds inclusive.

    Intervals may overlap and be of any length; a point is only compared with the running maximum of ``end_us``.
    Pass the source table of ``points`` as ``drawn_from`` to avoid computing them twice.
    """
    interval_starts = intervals.selectExpr(
        "run_id", "start_us AS t_us", "end_us AS _reach", "false AS _is_point"
    )
    timeline, source_timeline = (
        df.withColumn("_is_point", F.lit(True)).unionByName(
            interval_starts, allowMissingColumns=True
        )
        for df in (points, points if drawn_from is None else drawn_from)
    )
    starts_before_points = Order(
        ties=("_is_point", "seq") if "seq" in points.columns else ("_is_point",)
    )
    return (
        with_running_aggregates(
            timeline,
            {"_reach": running_max(F.col("_reach"))},
            starts_before_points,
            outline=source_timeline,
        )
        .filter("_is_point")
        .select(
            *points.columns,
            F.coalesce(F.col("t_us") <= F.col("_reach"), F.lit(False)).alias(flag_col)
        )
    )
