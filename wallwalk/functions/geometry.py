"""Expressions for poses and floor positions, in millimetres relative to the start of a run."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wallwalk.functions.numeric import finite, known

POSE_COLUMNS = ("x", "y", "heading")


def pose_or_origin(pose: Column) -> Column:
    """Return the pose struct, with all three fields set to 0 if any of them is null or NaN."""
    is_complete = known(*(pose[field] for field in POSE_COLUMNS))
    return F.struct(
        *(
            F.when(is_complete, pose[field]).otherwise(0.0).alias(field)
            for field in POSE_COLUMNS
        )
    )


def has_position() -> Column:
    """Check whether a telemetry row has a valid position. An all-zero pose means odometry was unavailable."""
    x_is_zero, y_is_zero, heading_is_zero = (
        F.col(field).eqNullSafe(0.0) for field in POSE_COLUMNS
    )
    return finite("x", "y") & ~(x_is_zero & y_is_zero & heading_is_zero)


def distance_between(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two structs with fields ``x`` and ``y``."""
    dx, dy = a["x"] - b["x"], a["y"] - b["y"]
    return F.sqrt(dx * dx + dy * dy)


def angle_between(a: Column, b: Column | float, circle: float = 360.0) -> Column:
    """Return the smallest angle between two headings, in degrees."""
    difference = F.abs(a - b) % circle
    return F.least(difference, circle - difference)


def grid_cell_columns(size_mm: float) -> dict[str, Column]:
    """Return ``cell_x`` and ``cell_y``, the indices of the floor grid cell containing the row's ``x`` and ``y``."""
    return {f"cell_{axis}": F.floor(F.col(axis) / size_mm) for axis in ("x", "y")}
