"""Detecting when a robot was not following the wall: paused by its button, or recovering from a collision."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.clock import seconds_to_micros
from wallwalk.functions.records import is_kind, is_pause_press
from wallwalk.operators.intervals import merge_intervals
from wallwalk.operators.running import (
    RunningAggregate,
    running_count,
    running_max,
    with_running_aggregates,
)
from wallwalk.operators.slices import INT64_MAX, RUN_ORDER
from wallwalk.session import materialize
from wallwalk.settings import Mission


def extract_mission_events(readings: DataFrame) -> DataFrame:
    """Reduce the readings in one scan to a small, materialized set of collisions, pause presses and slice ends."""
    is_event = is_kind("bump") | is_pause_press()
    event_seq = F.when(is_event, F.col("seq"))
    kind = F.when(is_event, F.col("kind")).otherwise("end").alias("kind")
    events = readings.groupBy(
        "run_id", RUN_ORDER.slice_number(readings), event_seq, kind
    ).agg(
        F.max("seq").alias("seq"),
        F.max("t_us").alias("t_us", metadata=readings.schema["t_us"].metadata),
    )
    return materialize(
        events.select("run_id", "seq", "t_us", "kind", F.lit(True).alias("left_on"))
    )


def activity_running_aggregates() -> dict[str, RunningAggregate]:
    """Return the running press count and latest collision time that :func:`activity_flags` requires."""
    bump_time = F.when(F.col("is_bump"), F.col("t_us"))
    return {
        "presses": running_count(F.col("is_press")),
        "bumped_us": running_max(bump_time),
    }


def activity_flags(mission: Mission) -> dict[str, Column]:
    is_recovering = F.isnotnull("bumped_us") & (
        F.col("t_us") - F.col("bumped_us") < seconds_to_micros(mission.recovery_s)
    )
    return {"paused": F.col("presses") % 2 == 1, "recovering": is_recovering}


def flag_record_activity(readings: DataFrame) -> DataFrame:
    flags = is_kind("bump").alias("is_bump"), is_pause_press().alias("is_press")
    return readings.select("run_id", "seq", "t_us", *flags)


def mark_inactive(readings: DataFrame, mission: Mission = Mission()) -> DataFrame:
    """Return each IR record with flags for whether the robot was ``paused`` or ``recovering``."""
    records = flag_record_activity(
        readings.filter(is_kind("ir", "bump") | is_pause_press())
    )
    return (
        with_running_aggregates(
            RUN_ORDER.gathered(records),
            activity_running_aggregates(),
            drop_repeats=True,
        )
        .filter("NOT (is_bump OR is_press)")
        .withColumns(activity_flags(mission))
        .select("run_id", "seq", "t_us", "paused", "recovering")
    )


def find_inactive_intervals(
    readings: DataFrame, mission: Mission = Mission()
) -> DataFrame:
    """Return the merged intervals in which a robot was paused or recovering, with pause and collision counts."""
    t_us = F.col("t_us")
    events = readings.filter(is_kind("bump") | is_pause_press()).select(
        "run_id", "seq", "t_us", is_kind("button").alias("is_press")
    )
    # Add a synthetic press at the end of each run to close any open pause.
    run_ends = (
        readings.groupBy("run_id")
        .agg(F.max("t_us").alias("t_us"))
        .withColumns({"seq": F.lit(INT64_MAX), "is_press": F.lit(True)})
    )
    is_press = F.col("is_press")
    with_press_counts = with_running_aggregates(
        events.unionByName(run_ends),
        {
            "presses": running_count(is_press),
            "pressed_us": running_max(F.when(is_press, t_us), inclusive=False),
        },
        drop_repeats=True,
    )
    intervals = (
        with_press_counts.filter(~is_press | (F.col("presses") % 2 == 0))
        .select(
            "run_id",
            F.when(is_press, F.col("pressed_us")).otherwise(t_us).alias("start_us"),
            F.when(is_press, t_us)
            .otherwise(t_us + seconds_to_micros(mission.recovery_s))
            .alias("end_us"),
            "is_press",
        )
        .filter("start_us < end_us")
    )
    counts = F.count_if(is_press).alias("pauses"), F.count_if(~is_press).alias(
        "collisions"
    )
    return merge_intervals(materialize(intervals), *counts, merge_touching=True)
