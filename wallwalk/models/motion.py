"""Door and wall beliefs from an array of range readings and the robot's angle and speed.

A robot swerves at door frames, and a fast one encounters doors more often. Angle, speed and IR class are therefore
modelled as conditionally independent evidence of a door. Each is learned from telemetry and omitted when unknown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.classes import (
    DOOR,
    IR,
    BinEdge,
    CategoricalVariable,
    discretize,
    ir_class,
)
from wallwalk.functions.geometry import angle_between, has_position
from wallwalk.functions.numeric import finite
from wallwalk.functions.records import is_kind, wall_side_channel
from wallwalk.models.cpts import DOOR_PRIOR, WALL_GIVEN_IR_AND_DOOR, Cpt, fit_network
from wallwalk.models.inference import (
    enumerate_cases,
    door_posterior,
    join_scored_cases,
    wall_probabilities,
)
from wallwalk.operators.asof import asof_join
from wallwalk.operators.features import extract_features
from wallwalk.operators.joins import join_facts
from wallwalk.operators.odometry import extract_positions

ANGLE = CategoricalVariable("angle_cat", ("Straight", "Veering", "Turning"))
SPEED = CategoricalVariable("speed_cat", ("Slow", "Normal", "Fast"))
ANGLE_EDGES = (BinEdge(2, closed=False), BinEdge(10, closed=True))
SPEED_EDGES = (BinEdge(80, closed=False), BinEdge(125, closed=True))

_DOOR_EVIDENCE_TABLES = (
    Cpt("ir", IR, (DOOR,)),
    Cpt("angle", ANGLE, (DOOR,)),
    Cpt("speed", SPEED, (DOOR,)),
)
MOTION_NETWORK = (DOOR_PRIOR, *_DOOR_EVIDENCE_TABLES, WALL_GIVEN_IR_AND_DOOR)


def angle_to_wall(heading: Column) -> Column:
    """Return the angle to the nearest corridor axis, from 0 to 45 degrees. Assumes corridors meet at right angles."""
    return F.when(finite(heading), angle_between(heading, 0.0, circle=90.0))


def _motion_class_columns() -> dict[str, Column]:
    return {
        ANGLE.column: discretize(F.abs("angle"), ANGLE_EDGES, ANGLE.values),
        SPEED.column: discretize(F.col("speed"), SPEED_EDGES, SPEED.values),
    }


def fit_motion_network(telemetry: DataFrame, runs: DataFrame) -> DataFrame:
    with_angle = telemetry.withColumn(
        "angle", F.when(has_position(), angle_to_wall(F.col("heading")))
    )
    features = join_facts(
        extract_features(with_angle, keep=["angle"]),
        runs.select("run_id", "speed"),
        "run_id",
        "left",
    )
    return fit_network(features.withColumns(_motion_class_columns()), MOTION_NETWORK)


def extract_motion_features(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each IR record with its wall-side ``ir``, last known position and ``angle``, and its run's ``speed``."""
    ir_records = readings.filter(is_kind("ir")).select(
        "run_id", "seq", "t_us", wall_side_channel().alias("ir")
    )
    poses = extract_positions(readings).withColumn(
        "angle", angle_to_wall(F.col("pose.heading"))
    )
    with_pose = asof_join(ir_records, poses, ["x", "y", "angle"], drop_repeats=True)
    return join_facts(with_pose, runs.select("run_id", "speed"), "run_id", "left")


def with_motion_belief(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the door ``belief`` and the wall distribution to rows with ``sensors``, ``angle`` and ``speed``.

    The input may provide the wall-side reading as ``ir`` instead of the full ``sensors`` array.
    """
    ir = wall_side_channel() if "sensors" in df.columns else F.col("ir")
    evidence_variables = [table.child for table in _DOOR_EVIDENCE_TABLES]
    beliefs = (
        enumerate_cases(model, evidence_variables)
        .withColumn("belief", door_posterior(sensors=_DOOR_EVIDENCE_TABLES))
        .withColumns(wall_probabilities(F.col("belief")))
        .drop("_model")
    )
    discretized = df.withColumns({IR.column: ir_class(ir), **_motion_class_columns()})
    return join_scored_cases(discretized, beliefs, evidence_variables)
