"""Odometry operators: robot positions and distance travelled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.geometry import (
    POSE_COLUMNS,
    angle_between,
    distance_between,
    has_position,
)
from wallwalk.functions.numeric import finite
from wallwalk.functions.records import is_kind
from wallwalk.operators.asof import asof_join
from wallwalk.operators.running import (
    latest,
    previous,
    running_sum,
    upcoming,
    with_running_aggregates,
)
from wallwalk.operators.slices import Order
from wallwalk.session import materialize

DOOR_PASSED_MM = 100.0

# Steps are rounded to micrometres and summed as integers, so path length does not depend on summation order.
UM_PER_MM = 1000

_PATH_ORDER = Order(axis="path_um", ties=(), width=30_000 * UM_PER_MM)


def has_valid_position() -> Column:
    return is_kind("pose") & finite("pose.x", "pose.y")


def extract_positions(readings: DataFrame) -> DataFrame:
    """Return the pose records with a valid position, adding top-level ``x`` and ``y`` columns."""
    return readings.filter(has_valid_position()).select("*", "pose.x", "pose.y")


def with_last_position(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``: the last known position as of each event's ``t_us``."""
    return asof_join(events, extract_positions(readings), ["x", "y"])


def with_spacing(doors: DataFrame) -> DataFrame:
    """Add ``spacing_mm``: the Euclidean distance from each door's ``x`` and ``y`` to the previous door in the run."""
    position = F.struct("x", "y")
    return with_running_aggregates(doors, {"_before": previous(position)}).select(
        *doors.columns, distance_between(position, F.col("_before")).alias("spacing_mm")
    )


def interpolate_positions(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``, linearly interpolated between the poses around each event; null if either is missing."""
    poses = extract_positions(readings).select(
        "run_id", "seq", "t_us", F.struct("t_us", "x", "y").alias("_pose")
    )
    pose = F.col("_pose")
    prev_pose = F.col("_before")
    next_pose = F.col("_after")
    timeline = events.unionByName(poses, allowMissingColumns=True)
    fraction = F.coalesce(
        F.try_divide(
            F.col("t_us") - prev_pose["t_us"], next_pose["t_us"] - prev_pose["t_us"]
        ),
        F.lit(0.0),
    )
    interpolated_cols = (
        (prev_pose[axis] + fraction * (next_pose[axis] - prev_pose[axis])).alias(axis)
        for axis in ("x", "y")
    )
    with_adjacent_poses = with_running_aggregates(
        timeline, {"_before": latest(pose), "_after": upcoming(pose)}
    )
    return with_adjacent_poses.filter(pose.isNull()).select(
        *events.columns, *interpolated_cols
    )


def compute_pose_steps(telemetry: DataFrame) -> DataFrame:
    """Return the rows with a complete pose, adding ``step_mm``, ``step_us`` and ``turn`` since the previous pose.

    All three are null for the first pose in a run.
    """
    pose = F.struct("t_us", *POSE_COLUMNS)
    prev_pose = F.col("_before")
    valid_poses = telemetry.filter(has_position() & finite("heading")).select(
        "run_id", "seq", "t_us", *POSE_COLUMNS
    )
    return with_running_aggregates(
        valid_poses, {"_before": previous(pose)}, drop_repeats=True
    ).select(
        *valid_poses.columns,
        distance_between(pose, prev_pose).alias("step_mm"),
        (F.col("t_us") - prev_pose["t_us"]).alias("step_us"),
        angle_between(F.col("heading"), prev_pose["heading"]).alias("turn"),
    )


def is_on_door_path() -> Column:
    """True for the telemetry rows used to measure the distance travelled past a door."""
    return F.isnotnull("doors") & has_position()


def offset_to_um(offset_mm: float) -> int:
    offset_um = round(offset_mm * UM_PER_MM)
    if offset_um < 1:
        raise ValueError("the distance past a door must be positive")
    return offset_um


def find_doors_passed(
    telemetry: DataFrame, offset_mm: float = DOOR_PASSED_MM
) -> DataFrame:
    """For each door, find the first later row at which the robot has travelled ``offset_mm`` beyond it."""
    offset_um = offset_to_um(offset_mm)
    state = F.struct("x", "y", "doors")
    prev_state = F.col("_before")
    steps = with_running_aggregates(
        telemetry.filter(is_on_door_path()),
        {"_before": previous(state)},
        drop_repeats=True,
    ).select(
        "run_id",
        "seq",
        "t_us",
        (state["doors"] > prev_state["doors"]).alias("is_door"),
        F.coalesce(
            F.rint(distance_between(state, prev_state) * UM_PER_MM), F.lit(0.0)
        ).alias("step_um"),
    )
    # Cap each step at the offset, which is already enough to pass every pending door. This keeps an outlier position
    # from overflowing the cumulative path length; the excess is added back to the reported distance.
    capped_step_um = F.least("step_um", F.lit(offset_um)).cast("bigint")
    path = materialize(
        with_running_aggregates(steps, {"path_um": running_sum(capped_step_um)}).filter(
            "is_door OR step_um > 0"
        )
    )

    doors = path.filter("is_door").select(
        "run_id",
        F.col("seq").alias("door_seq"),
        F.col("t_us").alias("door_t_us"),
        (F.col("path_um") + offset_um).alias("path_um"),
    )
    moving_steps = path.filter("step_um > 0").withColumn(
        "reached_um", F.col("path_um") - capped_step_um + F.col("step_um")
    )
    travelled_mm = (F.col("reached_um") - F.col("path_um") + offset_um) / UM_PER_MM
    return (
        asof_join(
            doors,
            moving_steps,
            ["seq", "t_us", "reached_um"],
            _PATH_ORDER,
            forward=True,
        )
        .filter(F.isnotnull("seq"))
        .select(
            "run_id",
            "door_seq",
            "door_t_us",
            "seq",
            "t_us",
            travelled_mm.alias("travelled_mm"),
        )
    )
