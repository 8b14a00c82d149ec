"""Mission reports: odometry, wall-following control quality and run outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.clock import US_PER_SECOND
from wallwalk.functions.geometry import distance_between
from wallwalk.operators.control import audit_pid, wall_error
from wallwalk.operators.median import exact_median
from wallwalk.operators.odometry import compute_pose_steps
from wallwalk.operators.running import previous
from wallwalk.session import materialize
from wallwalk.settings import PidControl

# A correction within this tolerance of its limit counts as saturated.
_SATURATION_MARGIN = 1e-6


def summarize_odometry(telemetry: DataFrame) -> DataFrame:
    """Compute each run's path length, displacement, total rotation and average measured speed."""
    position = F.struct("t_us", "seq", "x", "y")
    first = F.min(position)
    last = F.max(position)
    path_length = F.zeroifnull(F.sum("step_mm"))
    return (
        compute_pose_steps(telemetry)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("poses"),
            path_length.alias("path_mm"),
            distance_between(first, last).alias("displacement_mm"),
            F.zeroifnull(F.sum("turn")).alias("turned_degrees"),
            F.try_divide(
                path_length, (last["t_us"] - first["t_us"]) / US_PER_SECOND
            ).alias("speed_mm_s"),
        )
    )


def compute_control_quality(
    ticks: DataFrame, control: PidControl = PidControl()
) -> DataFrame:
    """Compute the PID controller's tracking error, saturated ticks and error zero crossings for each leg."""
    error = wall_error(F.col("ir"), control)
    sign = F.when(error != 0, F.signum(error))
    return (
        audit_pid(ticks, control, previous_sign=previous(sign))
        .groupBy("run_id", "leg", "side")
        .agg(
            F.count("*").alias("ticks"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.sqrt(F.avg(error * error)).alias("rms_error"),
            F.count_if(
                F.abs("correction") >= control.max_correction - _SATURATION_MARGIN
            ).alias("saturated_ticks"),
            F.count_if(sign != F.col("previous_sign")).alias("crossings"),
        )
    )


def summarize_outcomes_by_corridor(legs: DataFrame, runs: DataFrame) -> DataFrame:
    """Count two-leg runs by outcome and compute the median completion time for each corridor."""
    is_return_leg = F.col("leg") == 2
    status = F.col("status")
    missions = materialize(
        legs.join(runs.filter("program = 'two_leg'"), "run_id")
        .groupBy("run_id", "corridor_id")
        .agg(
            F.max(
                F.when(is_return_leg & (status == "completed"), F.col("end_us"))
            ).alias("finish_us"),
            F.bool_or(status == "overrun").alias("overran"),
            F.bool_or(is_return_leg).alias("turned_back"),
        )
    )
    counts = missions.groupBy("corridor_id").agg(
        F.count("*").alias("n_runs"),
        F.count("finish_us").alias("finished"),
        F.count_if("overran").alias("overrun"),
        F.count_if(F.isnull("finish_us") & ~F.col("overran")).alias("unfinished"),
        F.count_if("turned_back").alias("switched"),
    )
    medians = exact_median(missions, ["corridor_id"], "finish_us", "median_us").toDF(
        "corridor", "median_us"
    )
    return counts.join(medians, F.expr("corridor_id <=> corridor"), "left").select(
        *counts.columns, (F.col("median_us") / US_PER_SECOND).alias("median_finish_s")
    )
