"""Score rows with a learned model.

A row's score depends only on its classes, so scores are precomputed for every combination of classes (a "case").
The resulting lookup table has at most 100 rows and is broadcast for the join.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.classes import (
    BUMP,
    DOOR,
    IR,
    VARIABLES,
    WALL,
    WALL_PROBABILITY_COLUMNS,
    CategoricalVariable,
)
from wallwalk.models.cpts import (
    BUMPS_GIVEN_DOOR,
    CELL_KEYS,
    DOOR_PRIOR,
    DOOR_RATE,
    PARENT_SEPARATOR,
    WALL_GIVEN_IR_AND_DOOR,
    Cpt,
)
from wallwalk.operators.grid import explode_literal_rows

EVIDENCE_VARIABLES = (BUMP, IR, WALL)
SENSOR_TABLES = (BUMPS_GIVEN_DOOR, WALL_GIVEN_IR_AND_DOOR)

BELIEF_COLUMNS = ("run_id", "seq", "t_us", "bump_cat", "ir_cat", "wall_cat", "belief")


def enumerate_cases(
    model: DataFrame,
    variables: Sequence[CategoricalVariable],
    by: Sequence[str] = (),
    unknown: bool = True,
) -> DataFrame:
    """Return one row per model and combination of ``variables``, for use with :func:`probability`.

    If ``unknown`` is true, null is included as a value of each variable.
    """
    domains = [
        (*variable.values, None) if unknown else variable.values
        for variable in variables
    ]
    schema = ", ".join(
        f"{variable.column} {variable.sql_type}" for variable in variables
    )
    probability_map = F.map_from_entries(
        F.collect_list(F.struct(F.concat_ws(PARENT_SEPARATOR, *CELL_KEYS), "p"))
    )
    return (
        model.groupBy(*by)
        .agg(probability_map.alias("_model"))
        .select("*", explode_literal_rows(itertools.product(*domains), schema))
    )


def probability(table: Cpt, **overrides: object) -> Column:
    """Look up a case's probability in ``table``, with ``overrides`` replacing the values of the named variables.

    The result is null if a required variable is null.
    """

    def resolve_label(variable: CategoricalVariable) -> Column:
        return (
            F.lit(str(overrides[variable.column]))
            if variable.column in overrides
            else variable.label()
        )

    # concat_ws skips null labels, producing a key that matches no cell.
    parents = F.concat_ws(PARENT_SEPARATOR, *map(resolve_label, table.parents))
    return F.try_element_at(
        "_model",
        F.concat_ws(
            PARENT_SEPARATOR, F.lit(table.name), parents, resolve_label(table.child)
        ),
    )


def door_joint_probability(
    door: bool, prior: Cpt = DOOR_PRIOR, sensors: Sequence[Cpt] = SENSOR_TABLES
) -> Column:
    """Return the joint probability of ``door`` and a case's evidence, omitting factors with missing evidence."""
    p_door = probability(prior, door=True)
    factors = (
        F.coalesce(probability(table, door=door), F.lit(1.0)) for table in sensors
    )
    return math.prod(factors, start=p_door if door else 1 - p_door)


def door_posterior(
    prior: Cpt = DOOR_PRIOR, sensors: Sequence[Cpt] = SENSOR_TABLES
) -> Column:
    p_door_and_evidence = door_joint_probability(True, prior, sensors)
    return F.try_divide(
        p_door_and_evidence,
        p_door_and_evidence + door_joint_probability(False, prior, sensors),
    )


def join_scored_cases(
    df: DataFrame, scored_cases: DataFrame, variables: Sequence[CategoricalVariable]
) -> DataFrame:
    """Left join ``scored_cases`` to ``df`` on ``variables`` using null-safe equality.

    The cases are safe to broadcast because their number is bounded by the class combinations.
    """
    key_aliases = {
        variable.column: f"_case_{variable.column}" for variable in variables
    }
    join_condition = [
        F.col(name).eqNullSafe(F.col(case_name))
        for name, case_name in key_aliases.items()
    ]
    return df.join(
        F.broadcast(scored_cases.withColumnsRenamed(key_aliases)),
        join_condition,
        "left",
    ).drop(*key_aliases.values())


def build_belief_table(model: DataFrame) -> DataFrame:
    return (
        enumerate_cases(model, EVIDENCE_VARIABLES)
        .withColumn("belief", door_posterior())
        .drop("_model")
    )


def with_belief(evidence: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``belief``: the posterior probability of a door given the row's classes, or the prior if all are null."""
    return join_scored_cases(evidence, build_belief_table(model), EVIDENCE_VARIABLES)


def wall_probabilities(p_door: Column) -> dict[str, Column]:
    """Return a case's distribution over the wall classes, given its IR class and the door probability."""
    return {
        name: p_door * probability(WALL_GIVEN_IR_AND_DOOR, door=True, wall_cat=wall)
        + (1 - p_door) * probability(WALL_GIVEN_IR_AND_DOOR, door=False, wall_cat=wall)
        for name, wall in zip(WALL_PROBABILITY_COLUMNS, WALL.values)
    }


def with_wall_distribution(evidence: DataFrame, model: DataFrame) -> DataFrame:
    """Add the distribution over the wall classes. A null door flag is marginalized out using the prior."""
    p_door = F.coalesce(
        F.col("door").cast("double"), probability(DOOR_PRIOR, door=True)
    )
    distributions = (
        enumerate_cases(model, (IR, DOOR))
        .withColumns(wall_probabilities(p_door))
        .drop("_model")
    )
    return join_scored_cases(evidence, distributions, (IR, DOOR))


def with_surprise(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``surprise``: the row's negative log-likelihood in nats, given its IR class."""
    likelihood = F.when(F.col("door"), door_joint_probability(True)).otherwise(
        door_joint_probability(False)
    )
    scored_cases = (
        enumerate_cases(model, VARIABLES, unknown=False)
        .withColumn("surprise", -F.log(likelihood))
        .drop("_model")
    )
    return join_scored_cases(features, scored_cases, VARIABLES)


def predict_door_probabilities(models: DataFrame, by: Sequence[str]) -> DataFrame:
    """Predict P(door) per model and fully observed case by three methods: ``prior``, ``door_table`` and ``network``."""
    return (
        enumerate_cases(models, EVIDENCE_VARIABLES, by, unknown=False)
        .withColumns(
            {
                "prior": probability(DOOR_PRIOR, door=True),
                "door_table": probability(DOOR_RATE, door=True),
                "network": door_posterior(),
            }
        )
        .drop("_model")
    )
