"""Snapshots of each run's state at fixed-interval ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.geometry import POSE_COLUMNS, pose_or_origin
from wallwalk.functions.numeric import nan_to_null
from wallwalk.functions.records import channel, is_kind, is_right_bump
from wallwalk.operators.asof import asof_join, build_tick_grid
from wallwalk.operators.detection import right_ir
from wallwalk.operators.running import (
    latest,
    running_count,
    running_max,
    with_running_aggregates,
)
from wallwalk.operators.slices import Order
from wallwalk.session import materialize
from wallwalk.settings import Collector

# Ticks sort after records and doors with the same timestamp, so the snapshot includes them.
_RECORD, _DOOR, _TICK = range(3)
_TIMELINE_ORDER = Order(ties=("source", "seq"))


def select_collector_records(readings: DataFrame) -> DataFrame:
    """Materialize the columns the collector needs, so that all its outputs share one scan.

    Only the front and right IR channels keep their values.
    """
    sensors = F.when(
        is_kind("ir"),
        F.array(F.lit(None), F.lit(None), channel("front"), channel("right")),
    )
    return materialize(
        readings.select(
            "run_id",
            "seq",
            "t_us",
            "kind",
            sensors.alias("sensors"),
            "pose",
            "right_on",
        )
    )


def build_telemetry_snapshots(
    readings: DataFrame, doors: DataFrame, tick_s: float = Collector.tick_s
) -> DataFrame:
    """Build telemetry from raw records: the counters, wall distance and pose at every tick, even if unchanged."""
    records = readings.filter(is_kind("ir", "pose", "bump")).select(
        "run_id",
        "seq",
        "t_us",
        F.lit(_RECORD).alias("source"),
        is_right_bump().alias("is_bump"),
        right_ir().cast("double").alias("ir"),
        F.when(is_kind("pose"), pose_or_origin(F.col("pose"))).alias("pose"),
    )
    timeline = records.unionByName(
        doors.select("run_id", "seq", "t_us", F.lit(_DOOR).alias("source"), "door_no"),
        allowMissingColumns=True,
    ).unionByName(
        build_tick_grid(readings, tick_s).withColumn("source", F.lit(_TICK)),
        allowMissingColumns=True,
    )
    state = with_running_aggregates(
        timeline,
        {
            "bumps": running_count(F.col("is_bump")),
            "doors": running_max(F.col("door_no")),
            "ir": latest(F.col("ir")),
            "pose": latest(F.col("pose")),
        },
        _TIMELINE_ORDER,
        drop_repeats=True,
    )
    return state.filter(F.col("source") == _TICK).select(
        "run_id",
        "t_us",
        "bumps",
        F.coalesce("doors", F.lit(0)).alias("doors"),
        F.col("ir").alias("distance"),
        "ir",
        *(
            F.coalesce(f"pose.{field}", F.lit(0.0)).alias(field)
            for field in POSE_COLUMNS
        ),
    )


def resample(telemetry: DataFrame, tick_s: float = Collector.tick_s) -> DataFrame:
    """Resample irregular telemetry to a fixed interval, forward-filling the latest row and reporting its age."""
    source_df = telemetry.withColumns(
        {
            "source_seq": F.col("seq"),
            "source_us": F.col("t_us"),
            "distance": nan_to_null("distance"),
            "ir": nan_to_null("ir"),
        }
    )
    value_cols = ["bumps", "doors", "distance", "ir"]
    return asof_join(
        build_tick_grid(telemetry, tick_s),
        source_df,
        ["source_seq", "source_us", *value_cols],
    ).select(
        "run_id",
        "t_us",
        "source_seq",
        (F.col("t_us") - F.col("source_us")).alias("age_us"),
        *value_cols,
    )
