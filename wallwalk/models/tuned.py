"""Conditional probability tables (CPTs) that operators tune manually, per robot and per cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.clock import US_PER_SECOND
from wallwalk.functions.numeric import finite, known
from wallwalk.models.cpts import (
    CELL_KEYS,
    DEFAULT_DOOR_RATE,
    DOOR_RATE,
    list_declared_cells,
    normalize_weights,
)
from wallwalk.models.inference import SENSOR_TABLES
from wallwalk.operators.asof import asof_join
from wallwalk.operators.grid import create_literal_df
from wallwalk.operators.joins import join_facts
from wallwalk.operators.slices import Order

ROBOT_CELL_KEYS = ("robot_id", *CELL_KEYS)
TUNABLE_TABLES = (*SENSOR_TABLES, DOOR_RATE)

# The sum of four weights rounded to two decimals can differ from 1 by up to 0.02.
SUM_TOLERANCE = 0.025

_SENSOR_TABLE_NAMES = [table.name for table in SENSOR_TABLES]
_CELL_EDIT_ORDER = Order(
    keys=("cell",), axis="at_us", ties=("edit_id",), width=3600 * US_PER_SECOND
)


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return each cell's latest edit, breaking ties by highest ``edit_id``. A null or NaN weight marks a deletion."""
    latest_edit = F.max(F.struct("edited_at", "edit_id", "weight")).alias("winner")
    cells = edits.groupBy(*ROBOT_CELL_KEYS).agg(latest_edit)
    return cells.select(
        *ROBOT_CELL_KEYS, "winner.weight", "winner.edit_id", "winner.edited_at"
    )


def get_current_cells(edits: DataFrame) -> DataFrame:
    return get_latest_edits(edits).filter(known("weight"))


def normalize_cells(cells: DataFrame) -> DataFrame:
    """Normalize the valid weights of the two sensor tables so that each CPT row sums to 1."""
    valid_cells = cells.filter(
        F.col("cpt").isin(_SENSOR_TABLE_NAMES)
        & finite("weight")
        & (F.col("weight") >= 0)
    )
    return normalize_weights(
        valid_cells.select(*ROBOT_CELL_KEYS, "weight"),
        ["robot_id", "cpt", "parents"],
        "weight",
    )


def audit_cells(edits: DataFrame) -> DataFrame:
    """Count the validation failures in the current tables of each robot that has edits."""
    declared_cells = list_declared_cells(TUNABLE_TABLES)
    declared_df = create_literal_df(
        edits.sparkSession, declared_cells, "cpt string, parents string, outcome string"
    )
    declared_weight = F.when(known("weight") & F.col("declared"), F.col("weight"))
    row_stats = (
        get_latest_edits(edits)
        .join(
            F.broadcast(declared_df.withColumn("declared", F.lit(True))),
            list(CELL_KEYS),
            "left",
        )
        .groupBy("robot_id", "cpt", "parents")
        .agg(
            F.count_if(known("weight") & F.isnull("declared")).alias("undeclared"),
            F.count(declared_weight).alias("present"),
            F.count_if(~declared_weight.between(0, 1)).alias("out_of_range"),
            F.sum(declared_weight).alias("weight"),
        )
    )
    sums_to_one = F.col("cpt").isin(_SENSOR_TABLE_NAMES) & (
        F.abs(F.col("weight") - 1) <= SUM_TOLERANCE
    )
    n_distributions = sum(len(table.parent_labels) for table in SENSOR_TABLES)
    return (
        row_stats.groupBy("robot_id")
        .agg(
            F.sum("undeclared").alias("undeclared"),
            (len(declared_cells) - F.sum("present")).alias("absent"),
            F.sum("out_of_range").alias("out_of_range"),
            (n_distributions - F.count_if(sums_to_one)).alias("bad_sums"),
        )
        .withColumn(
            "usable", F.expr("undeclared + absent + out_of_range + bad_sums = 0")
        )
    )


def compare_with_learned(
    cells: DataFrame, fleet_model: DataFrame, robot_models: DataFrame
) -> DataFrame:
    """Join each declared tuned cell to its learned probabilities.

    ``gap`` is measured against the robot's model where it has data, and against the fleet model otherwise.
    """
    tunable_cells = fleet_model.filter(
        F.col("cpt").isin([table.name for table in TUNABLE_TABLES])
    )
    fleet_cells = tunable_cells.select(*CELL_KEYS, F.col("p").alias("fleet_p"))
    robot_cells = robot_models.select(
        *ROBOT_CELL_KEYS,
        F.col("total").alias("robot_total"),
        F.col("p").alias("robot_p")
    )
    learned_p = F.when(F.col("robot_total") > 0, F.col("robot_p")).otherwise(
        F.col("fleet_p")
    )
    return (
        cells.join(F.broadcast(fleet_cells), list(CELL_KEYS))
        .join(robot_cells, list(ROBOT_CELL_KEYS), "left")
        .fillna(0, ["robot_total"])
        .select(
            *ROBOT_CELL_KEYS,
            "weight",
            "fleet_p",
            "robot_total",
            "robot_p",
            (F.col("weight") - learned_p).alias("gap")
        )
    )


def door_probability_asof(
    features: DataFrame, runs: DataFrame, edits: DataFrame
) -> DataFrame:
    """Score each row with its robot's door table as of ``ts``, falling back to the default door rate."""
    # A struct keeps the join key non-null even for a run without a robot.
    cell_key = F.struct("robot_id", "parents").alias("cell")
    keyed_features = (
        join_facts(features, runs.select("run_id", "robot_id"), "run_id", "left")
        .withColumns(
            {"parents": DOOR_RATE.parents_label(), "at_us": F.unix_micros("ts")}
        )
        .select("run_id", "seq", cell_key, "at_us")
    )
    door_edits = edits.filter(
        (F.col("cpt") == DOOR_RATE.name) & F.col("outcome").isin(*DOOR_RATE.outcomes)
    )
    edit_history = door_edits.select(
        "*", cell_key, F.unix_micros("edited_at").alias("at_us")
    )
    in_range = F.col("weight").between(0, 1)
    return asof_join(
        keyed_features, edit_history, ["edit_id", "weight"], _CELL_EDIT_ORDER
    ).select(
        "run_id",
        "seq",
        F.when(in_range, F.col("edit_id")).alias("edit_id"),
        F.when(in_range, F.col("weight")).otherwise(DEFAULT_DOOR_RATE).alias("p_door"),
    )
