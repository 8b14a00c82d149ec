"""Consolidating several telemetry sources into one table, taking each run entirely from its highest-priority source."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.geometry import POSE_COLUMNS
from wallwalk.functions.numeric import nan_to_null
from wallwalk.operators.joins import join_facts
from wallwalk.operators.running import running_count, with_running_aggregates
from wallwalk.operators.slices import RUN_ORDER, Order


class TelemetrySource(NamedTuple):
    """A named source of telemetry.

    ``recorded`` has the ``run_id`` of every record in the source, and an ``offers`` flag for whether that record
    yields a telemetry row. ``rows`` takes the selected runs and returns their telemetry with ``row_no``.
    """

    name: str
    recorded: DataFrame
    rows: Callable[[DataFrame], DataFrame]


def filter_to_runs(df: DataFrame, selected_runs: DataFrame) -> DataFrame:
    return join_facts(df, selected_runs.select("run_id"), "run_id", "left_semi")


def deduplicate_and_number(df: DataFrame, order: Order = RUN_ORDER) -> DataFrame:
    """Deduplicate rows and add a 1-based ``row_no`` within each run."""
    return with_running_aggregates(
        df, {"row_no": running_count(F.lit(True))}, order, drop_repeats=True
    )


def choose_sources(sources: Sequence[TelemetrySource]) -> DataFrame:
    """Choose a source for each run.

    ``recorded_in`` lists the sources that contain the run, ``offered_by`` lists those with telemetry for it, and
    ``source`` is the first of the latter.
    """
    tagged_dfs = (
        source.recorded.select("run_id", "offers", F.lit(source.name).alias("name"))
        for source in sources
    )
    run_sources = reduce(DataFrame.union, tagged_dfs)

    def matching_source_names(condition: str) -> list[Column]:
        return [
            F.when(F.bool_or((F.col("name") == s.name) & F.expr(condition)), s.name)
            for s in sources
        ]

    sources_by_run = run_sources.groupBy("run_id").agg(
        F.array_compact(F.array(*matching_source_names("true"))).alias("recorded_in"),
        F.array_compact(F.array(*matching_source_names("offers"))).alias("offered_by"),
    )
    return sources_by_run.withColumn("source", F.get("offered_by", 0))


def consolidate(
    sources: Sequence[TelemetrySource], choices: DataFrame, runs: DataFrame
) -> DataFrame:
    """Union each run's rows from its chosen source and add its robot and corridor.

    Each source processes only the runs assigned to it.
    """
    double_columns = [
        nan_to_null(name).alias(name) for name in ("distance", "ir", *POSE_COLUMNS)
    ]
    source_dfs = (
        source.rows(choices.filter(F.col("source") == source.name)).select(
            "run_id",
            "row_no",
            F.lit(source.name).alias("source"),
            "t_us",
            "bumps",
            "doors",
            *double_columns
        )
        for source in sources
    )
    telemetry = reduce(DataFrame.union, source_dfs)
    enriched = join_facts(
        telemetry, runs.select("run_id", "robot_id", "corridor_id"), "run_id", "left"
    )
    return enriched.select(
        *telemetry.columns[:3], "robot_id", "corridor_id", *telemetry.columns[3:]
    )
