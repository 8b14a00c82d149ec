"""Door beliefs from manually tuned CPTs, with the learned model as a fallback.

A CPT *row* is the four weights for one combination of parent values. A valid tuned row overrides the whole learned row.
Rows with a null ``robot_id`` are defaults for every run, and robot-specific rows take precedence over them.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.classes import DOOR
from wallwalk.functions.numeric import finite
from wallwalk.models.cpts import DOOR_PRIOR, PARENT_SEPARATOR, Cpt
from wallwalk.models.inference import (
    EVIDENCE_VARIABLES,
    SENSOR_TABLES,
    enumerate_cases,
    door_posterior,
    join_scored_cases,
    probability,
)
from wallwalk.operators.joins import join_facts

_ROW_NAMES = [
    PARENT_SEPARATOR.join((t.name, parents))
    for t in SENSOR_TABLES
    for parents in t.parent_labels
]
_MAX_OUTCOMES = 4


def _index_of(names: list[str] | tuple[str, ...], *parts: Column | str) -> Column:
    """Return the zero-based index of the concatenated ``parts`` in ``names``, or null if not found."""
    position = F.array_position(
        F.lit(list(names)), F.concat_ws(PARENT_SEPARATOR, *parts)
    )
    return F.nullifzero(position).cast("int") - 1


def validate_tuned_rows(cells: DataFrame) -> DataFrame:
    """Return each tuned row of the two sensor tables with its ``weights``, and a ``reason`` if it is invalid.

    Undeclared cells are ignored.
    """
    outcome_index = F.coalesce(
        *(
            F.when(F.col("cpt") == t.name, _index_of(t.outcomes, "outcome"))
            for t in SENSOR_TABLES
        )
    )
    indexed_cells = cells.withColumns(
        {"row": _index_of(_ROW_NAMES, "cpt", "parents"), "place": outcome_index}
    )
    cpt_rows = (
        indexed_cells.dropna(subset=["row", "place"])
        .groupBy("robot_id", "cpt", "parents", "row")
        .agg(
            F.array(
                *(
                    F.max(F.when(F.col("place") == i, F.col("weight")))
                    for i in range(_MAX_OUTCOMES)
                )
            ).alias("weights"),
            F.count("*").alias("cells"),
        )
    )
    reason = (
        F.when(F.col("cells") > _MAX_OUTCOMES, "given_twice")
        .when(F.exists("weights", F.isnull), "missing_weight")
        .when(~F.forall("weights", lambda weight: finite(weight)), "not_finite")
        .when(F.array_min("weights") < 0, "negative_weight")
        .when(F.array_max("weights") == 0, "all_zero")
    )
    return cpt_rows.withColumn("reason", reason).drop("cells")


def unusable_rows(validated_rows: DataFrame) -> DataFrame:
    return validated_rows.filter("reason IS NOT NULL").select(
        "robot_id", "cpt", "parents", "reason"
    )


def normalize_valid_rows(validated_rows: DataFrame) -> DataFrame:
    """Return the valid rows with their weights normalized to sum to 1 as ``shares``."""
    total = F.aggregate("weights", F.lit(0.0), lambda acc, weight: acc + weight)
    shares = F.transform("weights", lambda weight: weight / total)
    return validated_rows.filter("reason IS NULL").select(
        "robot_id", "cpt", "parents", "row", shares.alias("shares")
    )


def with_tuned_belief(
    evidence: DataFrame, runs: DataFrame, model: DataFrame, valid_rows: DataFrame
) -> DataFrame:
    """Compute each row's ``belief`` under its robot's tables, its ``fleet_belief`` and its count of ``tuned_cells``."""
    factors = [(table, door) for door in DOOR.values for table in SENSOR_TABLES]
    scored_cases = enumerate_cases(model, EVIDENCE_VARIABLES).select(
        *(variable.column for variable in EVIDENCE_VARIABLES),
        probability(DOOR_PRIOR, door=True).alias("prior"),
        door_posterior().alias("fleet_belief"),
        F.array(*(_lookup_factor(table, door) for table, door in factors)).alias(
            "factors"
        ),
    )
    robot_overrides = valid_rows.groupBy("robot_id").agg(
        F.map_from_entries(F.collect_list(F.struct("row", "shares"))).alias("own")
    )
    run_overrides = join_facts(
        runs.select("run_id", "robot_id"), robot_overrides, "robot_id", "left"
    )
    joined = join_scored_cases(
        join_facts(evidence, run_overrides, "run_id", "left"),
        scored_cases,
        EVIDENCE_VARIABLES,
    )
    joined = joined.withColumn(
        "common",
        robot_overrides.filter("robot_id IS NULL").agg(F.first("own")).scalar(),
    )

    def tuned_probability(factor: Column) -> Column:
        return F.coalesce(F.col("own")[factor["row"]], F.col("common")[factor["row"]])[
            factor["place"]
        ]

    def joint_probability(door: bool) -> Column:
        door_factors = (
            F.col("factors")[i]
            for i, (_, factor_door) in enumerate(factors)
            if factor_door == door
        )
        prior = F.col("prior") if door else 1 - F.col("prior")
        return math.prod(
            (
                F.coalesce(tuned_probability(factor), factor["learned"], F.lit(1.0))
                for factor in door_factors
            ),
            start=prior,
        )

    return joined.select(
        "run_id",
        "seq",
        "t_us",
        "robot_id",
        sum(
            tuned_probability(F.col("factors")[i]).isNotNull().cast("int")
            for i in range(len(factors))
        ).alias("tuned_cells"),
        F.try_divide(
            joint_probability(True), joint_probability(True) + joint_probability(False)
        ).alias("belief"),
        "fleet_belief",
    )


def _lookup_factor(table: Cpt, door: bool) -> Column:
    """Return the row index, outcome index and learned probability of a case's CPT cell. Null for unknown classes."""
    parent_labels = (
        F.lit(str(door)) if parent is DOOR else parent.label()
        for parent in table.parents
    )
    return F.struct(
        _index_of(_ROW_NAMES, F.lit(table.name), *parent_labels).alias("row"),
        _index_of(table.outcomes, table.child.label()).alias("place"),
        probability(table, door=door).alias("learned"),
    )
