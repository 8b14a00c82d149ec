"""Column expressions for the proportional and PID wall-following controllers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wallwalk.functions.numeric import clamp
from wallwalk.settings import PidControl, ProportionalControlConfig


def pid_correction(
    error: Column,
    error_sum: Column,
    previous_error: Column,
    side: Column,
    config: PidControl,
) -> Column:
    """Return the clamped PID correction, negated when the wall is on the left."""
    raw_correction = (
        config.kp * error
        + config.ki * error_sum * config.step_s
        + config.kd * (error - previous_error) / config.step_s
    )
    clamped = clamp(raw_correction, -config.max_correction, config.max_correction)
    return F.when(side == "left", 0.0 - clamped).otherwise(clamped)


def wheel_speeds(
    correction: Column, config: ProportionalControlConfig | PidControl
) -> list[Column]:
    """Return ``left_speed`` and ``right_speed`` for a correction, clamped to the motor speed limits."""
    return [
        clamp(config.base_speed + correction, config.min_speed, config.max_speed).alias(
            "left_speed"
        ),
        clamp(config.base_speed - correction, config.min_speed, config.max_speed).alias(
            "right_speed"
        ),
    ]
