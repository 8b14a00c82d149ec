"""Expressions for raw records: record kind, IR channel values and IR-to-distance conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1-based index of each named channel in the sensor array; -1 is the last element.
CHANNELS = {"left": 1, "front": 3, "right": -1}

# Default calibration for uncalibrated robots: centimetres = (IR - a) / b.
DEFAULT_CAL_A = 2000.0
DEFAULT_CAL_B = -150.0


def is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def is_right_bump() -> Column:
    return is_kind("bump") & F.col("right_on").eqNullSafe(True)


def is_pause_press() -> Column:
    """Check whether a record is a press of the left button, which pauses or resumes the robot."""
    return is_kind("button") & F.col("left_on").eqNullSafe(True)


def channel(side: str | Column) -> Column:
    """Return a record's left, front or right IR value, or null if the sensor array is too short.

    Pass a column as ``side`` to select the channel per row.
    """
    if isinstance(side, str):
        return F.try_element_at("sensors", F.lit(CHANNELS[side]))
    return F.coalesce(*(F.when(side == name, channel(name)) for name in CHANNELS))


def valid_channel(side: str) -> Column:
    """Like :func:`channel`, but return null for negative values, which indicate a sensor fault."""
    value = channel(side)
    return F.when(value >= 0, value)


def wall_side_channel() -> Column:
    """Return the stronger of the two side channels, which is the one facing the wall being followed."""
    return F.greatest(valid_channel("left"), valid_channel("right"))


def centimetres(
    ir: Column, a: Column | float = DEFAULT_CAL_A, b: Column | float = DEFAULT_CAL_B
) -> Column:
    """Convert an IR value to centimetres. The result is not clamped, so it is negative for a very strong signal."""
    return (ir - a) / b
