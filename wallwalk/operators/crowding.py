"""Data skew mitigation that limits the number of rows per slice.

Robots record about a dozen times a second, so a slice normally holds a few thousand rows. Unbounded duplicates from
a sender, a much higher sampling rate or a stuck clock could still put a third of a table into one slice.
"""

from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wallwalk.operators.slices import RUN_ORDER, SkewSplits

MAX_ROWS_PER_SLICE_KEY = "spark.wallwalk.maxRowsPerSlice"
DEFAULT_MAX_ROWS_PER_SLICE = 250_000


@dataclass
class SkewMitigation:
    """Deduplicates selected runs before any shuffle by slice, and splits the oversized slices of selected runs.

    This changes how records are distributed across tasks, never the set of distinct records.
    """

    repeating_runs: set[int] = field(default_factory=set)
    cuts: dict[int, SkewSplits] = field(default_factory=dict)

    def __call__(self, records: DataFrame) -> DataFrame:
        if self.repeating_runs:
            needs_dedup = F.col("run_id").isin(self.repeating_runs)
            records = records.filter(~needs_dedup).unionByName(
                records.filter(needs_dedup).dropDuplicates(["run_id", "seq"])
            )
        return RUN_ORDER.with_cuts(records, self.cuts) if self.cuts else records


def plan_skew_mitigation(records: DataFrame) -> SkewMitigation:
    """Plan the deduplication and splits that keep every slice of ``records`` within the session's row limit.

    Normally a single count-only scan over a few columns shows that no slice is over the limit. Otherwise it returns
    the ids of the skewed runs, and further scans read only those runs.
    """
    max_rows = int(
        records.sparkSession.conf.get(
            MAX_ROWS_PER_SLICE_KEY, str(DEFAULT_MAX_ROWS_PER_SLICE)
        )
    )
    mitigation = SkewMitigation()
    run_ids = _find_runs_over_limit(records, max_rows)
    if not run_ids:
        return mitigation
    records = records.filter(F.col("run_id").isin(run_ids))
    while skewed_runs := _profile_skewed_runs(mitigation(records), max_rows):
        if (
            runs_to_dedup := {run.run_id for run in skewed_runs if run.repeats}
            - mitigation.repeating_runs
        ):
            mitigation.repeating_runs |= runs_to_dedup
            continue
        hot_timestamps = _find_hot_timestamps(
            mitigation(records), [run.run_id for run in skewed_runs], max_rows // 2
        )
        splits = {
            run.run_id: _refine_splits(
                mitigation.cuts.get(run.run_id),
                run,
                hot_timestamps[run.run_id],
                max_rows,
            )
            for run in skewed_runs
        }
        if splits.items() <= mitigation.cuts.items():
            break
        mitigation.cuts |= splits
    return mitigation


def _find_runs_over_limit(records: DataFrame, max_rows: int) -> list[int]:
    slice_counts = records.groupBy("run_id", RUN_ORDER.slice_number(records)).count()
    skewed_runs = (
        slice_counts.filter(f"count > {max_rows} AND run_id IS NOT NULL")
        .select("run_id")
        .distinct()
    )
    return [run.run_id for run in skewed_runs.collect()]


def _profile_skewed_runs(records: DataFrame, max_rows: int) -> list[Row]:
    """Return the time range of each run's oversized slices and a slice width that targets half of ``max_rows``."""
    slice_stats = records.groupBy("run_id", RUN_ORDER.slice_number(records)).agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("seq", rsd=0.2).alias("distinct_rows"),
        F.min("t_us").alias("start"),
        F.max("t_us").alias("end"),
    )
    return (
        slice_stats.filter(
            f"rows > {max_rows} AND run_id IS NOT NULL AND start IS NOT NULL"
        )
        .groupBy("run_id")
        .agg(
            F.expr("bool_or(rows > 2 * distinct_rows)").alias("repeats"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.expr(f"min((double(`end`) - start) * {max_rows} / (2 * rows))").alias(
                "width"
            ),
        )
        .collect()
    )


def _find_hot_timestamps(
    records: DataFrame, run_ids: list[int], max_rows: int
) -> dict[int, list[int]]:
    timestamp_counts = (
        records.filter(F.col("run_id").isin(run_ids)).groupBy("run_id", "t_us").count()
    )
    hot_timestamps = (
        timestamp_counts.filter(F.col("count") > max_rows)
        .groupBy("run_id")
        .agg(F.sort_array(F.collect_list("t_us")))
    )
    return defaultdict(list, hot_timestamps.collect())


def _refine_splits(
    splits: SkewSplits | None, profile: Row, hot_timestamps: list[int], max_rows: int
) -> SkewSplits:
    """Return the next splits to try. Hot timestamps are isolated first, since they inflate the density estimate."""
    block_size = max(max_rows // 4, 1)
    if splits is None and hot_timestamps:
        return SkewSplits(stuck=tuple(hot_timestamps), block=block_size)
    start = profile.start
    end = profile.end
    width = max(int(profile.width), 1)
    if splits and splits.start < splits.end:
        start = min(start, splits.start)
        end = max(end, splits.end)
        width = min(width, splits.width)
    return SkewSplits(start, end, width, tuple(hot_timestamps), block_size)
