"""IR reading preprocessing: calibration, downsampling and pose alignment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.geometry import pose_or_origin
from wallwalk.functions.numeric import finite
from wallwalk.functions.records import (
    CHANNELS,
    DEFAULT_CAL_A,
    DEFAULT_CAL_B,
    centimetres,
    channel,
    is_kind,
)
from wallwalk.operators.asof import asof_join
from wallwalk.operators.cleaning import select_deduplicated
from wallwalk.operators.cooldown import throttle
from wallwalk.operators.joins import join_facts
from wallwalk.settings import Collector


def calibrate_distances(
    readings: DataFrame, runs: DataFrame, robots: DataFrame
) -> DataFrame:
    """Convert the three named channels to centimetres, using the robot's calibration if valid, else the default."""
    calibrated_robots = robots.filter(finite("cal_a", "cal_b") & (F.col("cal_b") != 0))
    calibrations = runs.join(calibrated_robots, "robot_id").select(
        "run_id", "cal_a", "cal_b"
    )
    cal_a = F.coalesce("cal_a", F.lit(DEFAULT_CAL_A))
    cal_b = F.coalesce("cal_b", F.lit(DEFAULT_CAL_B))
    ir_readings = select_deduplicated(
        readings.filter(is_kind("ir")),
        *(channel(side).alias(side) for side in CHANNELS),
    )
    return join_facts(ir_readings, calibrations, "run_id", "left").select(
        "run_id",
        "seq",
        *(
            centimetres(F.col(side), cal_a, cal_b).alias(f"{side}_cm")
            for side in CHANNELS
        ),
        F.isnotnull("cal_b").alias("own_calibration"),
    )


def align_poses(readings: DataFrame) -> DataFrame:
    """As-of join each IR record to the latest pose record at or before it, and add that pose's age."""
    poses = readings.filter(is_kind("pose")).withColumns(
        {
            "pose_seq": F.col("seq"),
            "pose_us": F.col("t_us"),
            "pose": pose_or_origin(F.col("pose")),
        }
    )
    ir_readings = readings.filter(is_kind("ir")).select("run_id", "seq", "t_us")
    return asof_join(
        ir_readings, poses, ["pose_seq", "pose_us", "pose"], drop_repeats=True
    ).select(
        "run_id",
        "seq",
        "t_us",
        "pose_seq",
        (F.col("t_us") - F.col("pose_us")).alias("age_us"),
        "pose.*",
    )


def sample_front(
    readings: DataFrame, every_s: float = Collector.front_every_s
) -> DataFrame:
    """Downsample the front channel to at most one numbered sample every ``every_s`` seconds."""
    front_readings = readings.filter(is_kind("ir")).select(
        "run_id", "seq", "t_us", channel("front").alias("front")
    )
    samples = throttle(
        front_readings.filter(F.isnotnull("front")), every_s, "sample_no"
    )
    return samples.select("run_id", "sample_no", "seq", "t_us", "front")
