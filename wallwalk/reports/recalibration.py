"""Reports on how new IR calibrations would have changed the controller output of recorded runs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.operators.control import audit_pid
from wallwalk.operators.joins import join_facts
from wallwalk.settings import PidControl

# A calibration with a smaller absolute slope cannot be inverted to convert an IR value to a distance.
MIN_SLOPE = 1e-4


def replay_control(
    trace: DataFrame, runs: DataFrame, calibrations: DataFrame, control: PidControl
) -> DataFrame:
    """Recompute the controller output with each robot's fitted calibration, keeping the original for comparison.

    ``trace`` must include each tick's ``seq`` and ``ir``. Runs with no valid calibration use the one in ``control``.
    """
    valid_calibrations = calibrations.filter(
        F.col("fitted") & (F.abs("cal_b") > MIN_SLOPE)
    ).select("robot_id", "cal_a", "cal_b")
    run_calibrations = join_facts(
        runs.select("run_id", "robot_id"), valid_calibrations, "robot_id", "left"
    )
    ticks = (
        join_facts(
            trace.drop("left_speed", "right_speed"), run_calibrations, "run_id", "left"
        )
        .withColumnsRenamed(
            {"distance_cm": "original_cm", "correction": "original_correction"}
        )
        .withColumn("recalibrated", F.isnotnull("cal_b"))
        .fillna({"cal_a": control.cal_a, "cal_b": control.cal_b})
    )
    return audit_pid(
        ticks, replace(control, cal_a=F.col("cal_a"), cal_b=F.col("cal_b"))
    )


def summarize_impact_by_leg(replayed: DataFrame) -> DataFrame:
    """Summarize each leg's mean replayed distance and the changes in distance and correction from the original."""
    distance_shift = F.col("distance_cm") - F.col("original_cm")
    correction_change = F.when(
        F.col("recalibrated"), F.abs(F.col("correction") - F.col("original_correction"))
    ).otherwise(0.0)
    return replayed.groupBy(
        "run_id", "leg", "side", "robot_id", "recalibrated", "cal_a", "cal_b"
    ).agg(
        F.count("*").alias("ticks"),
        F.avg("distance_cm").alias("mean_distance_cm"),
        F.avg(distance_shift).alias("distance_shift_cm"),
        F.avg(correction_change).alias("mean_correction_change"),
        F.max(correction_change).alias("max_correction_change"),
    )
