"""Read and write models as Parquet for downstream jobs and as human-readable CSV tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallwalk.models.cpts import (
    BUMPS_GIVEN_DOOR,
    DOOR_RATE,
    PARENT_SEPARATOR,
    WALL_GIVEN_IR_AND_DOOR,
    pivot_cpt,
    round_probabilities,
)
from wallwalk.session import run_concurrently
from wallwalk.sources import files
from wallwalk.sources.tables import require_columns
from wallwalk.sources.versions import read_published, stored

MODEL_TABLE = "model"

# Maps each export name to its CPT and the column headers that follow the parent columns.
CSV_TABLES = {
    "cpt_door_detection": (DOOR_RATE, ("Probability of Door Detection",)),
    "cpt_bumps_given_door_detected": (BUMPS_GIVEN_DOOR, BUMPS_GIVEN_DOOR.outcomes),
    "cpt_wall_distance_given_ir_and_door": (
        WALL_GIVEN_IR_AND_DOOR,
        WALL_GIVEN_IR_AND_DOOR.outcomes,
    ),
}
_SENSOR_FILES = {
    name: table for name, (table, _) in CSV_TABLES.items() if not table.rate
}


def write_model(model: DataFrame, folder: str) -> DataFrame:
    """Write an unrounded model with its counts to a version folder, and return it reloaded from storage."""
    return stored(model, f"{folder}/{MODEL_TABLE}")


def write_models(models: DataFrame, folder: str, group_columns: list[str]) -> DataFrame:
    """Write one model per group, sorted so that readers can skip other groups using Parquet statistics."""
    return write_model(models.sortWithinPartitions(*group_columns), folder)


def load_model(spark: SparkSession, root: str, **group_filters: object) -> DataFrame:
    """Load the current model under ``root``, optionally filtered to one group, e.g. ``surface="tile"``."""
    model = read_published(spark, root, MODEL_TABLE)
    for name, value in group_filters.items():
        model = model.filter(F.col(name).eqNullSafe(value)).drop(name)
    return model


def write_cpt_tables(model: DataFrame, folder: str) -> None:
    """Write a single model's three CPTs as CSV, rounded and in class order. Each has at most 16 rows."""

    def write_table(name: str) -> None:
        table, headers = CSV_TABLES[name]
        pivoted_df = pivot_cpt(
            round_probabilities(model).coalesce(1), table, headers
        ).sortWithinPartitions("ordinal")
        parent_columns = (
            parent.label().alias(parent.heading) for parent in table.parents
        )
        pivoted_df.select(*parent_columns, *headers).write.csv(
            f"{folder}/{name}", header=True
        )

    run_concurrently(
        model.sparkSession, *(partial(write_table, name) for name in CSV_TABLES)
    )


def write_sensor_tables(df: DataFrame, folder: str) -> None:
    """Write per-robot bump and wall CPTs as unrounded CSV, from rows of ``(robot_id, cpt, parents, shares)``."""
    labels = F.split("parents", f"[{PARENT_SEPARATOR}]")
    for name, table in _SENSOR_FILES.items():
        parent_columns = (
            labels[i].alias(parent.heading) for i, parent in enumerate(table.parents)
        )
        outcome_columns = (
            F.col("shares")[i].alias(outcome)
            for i, outcome in enumerate(table.outcomes)
        )
        class_order = F.array_position(F.lit(table.parent_labels), F.col("parents"))
        sorted_df = df.filter(F.col("cpt") == table.name).sortWithinPartitions(
            "robot_id", class_order
        )
        sorted_df.select("robot_id", *parent_columns, *outcome_columns).write.csv(
            f"{folder}/{name}", header=True
        )


def read_sensor_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported bump and wall CPTs and unpivot them to ``(robot_id, cpt, parents, outcome, weight)``.

    Each table is either an exported folder or a single ``NAME.csv`` file. Columns are matched by header. A missing
    ``robot_id`` column and non-numeric weights are read as null.
    """
    cell_dfs = []
    for name, table in _SENSOR_FILES.items():
        path = f"{folder}/{name}"
        raw_df = spark.read.csv(
            path if files.exists(spark, path) else f"{path}.csv", header=True
        )
        require_columns(
            raw_df, [*(parent.heading for parent in table.parents), *table.outcomes]
        )
        robot_id = F.col("robot_id") if "robot_id" in raw_df.columns else F.lit(None)
        # Normalize case, because spreadsheets save booleans in uppercase.
        parent_columns = (
            F.initcap(p.heading) if p.sql_type == "boolean" else F.col(p.heading)
            for p in table.parents
        )
        weights = F.array(
            *(F.col(outcome).try_cast("double") for outcome in table.outcomes)
        )
        cell_dfs.append(
            raw_df.select(
                robot_id.cast("bigint").alias("robot_id"),
                F.lit(table.name).alias("cpt"),
                F.concat_ws(PARENT_SEPARATOR, *parent_columns).alias("parents"),
                F.explode(
                    F.map_from_arrays(F.lit(list(table.outcomes)), weights)
                ).alias("outcome", "weight"),
            )
        )
    return reduce(DataFrame.union, cell_dfs)
