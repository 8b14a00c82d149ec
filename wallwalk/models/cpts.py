"""Learn conditional probability tables (CPTs).

A model is a DataFrame with one row per declared cell: ``cpt``, ``parents``, ``outcome``, the counts ``n`` and
``total``, and the unrounded probability ``p``. The input is aggregated once into joint counts over all variables,
and every table is derived from that small result. Extra ``by`` columns produce one model per group.
"""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.classes import (
    BUMP,
    DOOR,
    IR,
    VARIABLES,
    WALL,
    CategoricalVariable,
)
from wallwalk.functions.numeric import round_half_even
from wallwalk.operators.grid import explode_literal_rows
from wallwalk.operators.joins import join_facts

CELL_KEYS = ("cpt", "parents", "outcome")
JOINT_COUNTS_SCHEMA = (
    "door boolean, bump_cat string, ir_cat string, wall_cat string, n bigint"
)
MODEL_SCHEMA = (
    "cpt string, parents string, outcome string, n bigint, total bigint, p double"
)
PARENT_SEPARATOR = "|"

# Fallback P(door) for unobserved combinations of bump class and wall distance.
DEFAULT_DOOR_RATE = 0.1

# Estimates a probability from a cell's count, the total for its parents and the number of outcomes.
Estimator = Callable[[Column, Column, int], Column]


def laplace(n: Column, total: Column, outcomes: int) -> Column:
    """Estimate a probability with Laplace (add-one) smoothing."""
    return (n + 1) / (total + outcomes)


def frequency_estimator(unseen: float | None) -> Estimator:
    """Return a relative frequency estimator that falls back to ``unseen`` for unobserved parent combinations."""
    return lambda n, total, _: F.when(total > 0, n / total).otherwise(unseen)


def smoothed_frequency(n: Column, total: Column, outcomes: int) -> Column:
    """Apply add-one smoothing to relative frequencies. The result stays near uniform regardless of sample size."""
    return F.when(total > 0, (n / total + 1) / (1 + outcomes)).otherwise(1 / outcomes)


@dataclass(frozen=True)
class Cpt:
    """Definition of the table P(``child`` | ``parents``). If ``rate`` is set, only the last outcome is included."""

    name: str
    child: CategoricalVariable
    parents: tuple[CategoricalVariable, ...] = ()
    estimate: Estimator = laplace
    rate: bool = False

    @property
    def outcomes(self) -> tuple[str, ...]:
        return self.child.labels[-1:] if self.rate else self.child.labels

    @property
    def parent_labels(self) -> list[str]:
        """The ``parents`` label of every combination of parent values, in class order."""
        return [
            PARENT_SEPARATOR.join(labels)
            for labels in itertools.product(*(p.labels for p in self.parents))
        ]

    def parents_label(self) -> Column:
        """Build the ``parents`` label from a row's parent columns."""
        return F.concat_ws(
            PARENT_SEPARATOR, *(parent.label() for parent in self.parents)
        )

    def cell_of_row(self) -> Column:
        """Return a row's cell key as a ``parents`` and ``outcome`` struct. Rows with a null variable match no cell."""
        outcome = self.child.label()
        return F.when(
            outcome.isNotNull(),
            F.struct(self.parents_label().alias("parents"), outcome.alias("outcome")),
        )


DOOR_PRIOR = Cpt("prior", DOOR, (), frequency_estimator(None), rate=True)
BUMPS_GIVEN_DOOR = Cpt("bumps", BUMP, (DOOR,))
WALL_GIVEN_IR_AND_DOOR = Cpt("wall", WALL, (IR, DOOR))
DOOR_RATE = Cpt(
    "door", DOOR, (BUMP, WALL), frequency_estimator(DEFAULT_DOOR_RATE), rate=True
)

NETWORK = (DOOR_PRIOR, BUMPS_GIVEN_DOOR, WALL_GIVEN_IR_AND_DOOR, DOOR_RATE)
FREQUENCY_SMOOTHED_NETWORK = (
    DOOR_PRIOR,
    replace(BUMPS_GIVEN_DOOR, estimate=smoothed_frequency),
    WALL_GIVEN_IR_AND_DOOR,
    DOOR_RATE,
)


def list_declared_cells(tables: Sequence[Cpt]) -> list[tuple[str, str, str]]:
    return [
        (t.name, parents, outcome)
        for t in tables
        for parents in t.parent_labels
        for outcome in t.outcomes
    ]


def compute_joint_counts(
    features: DataFrame,
    by: Sequence[Column | str] = (),
    variables: Sequence[CategoricalVariable] = VARIABLES,
) -> DataFrame:
    """Count rows as ``n`` per observed combination of ``variables``: at most 96 rows per group for the network."""
    return features.groupBy(*by, *(variable.column for variable in variables)).agg(
        F.count("*").alias("n")
    )


def sum_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up joint counts to the ``by`` columns and the network's variables."""
    return counts.groupBy(*by, *(variable.column for variable in VARIABLES)).agg(
        F.sum("n").alias("n")
    )


def joint_counts_by_run_attributes(
    features: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Compute joint counts grouped by the per-run columns in ``attributes``, which are null for unmatched runs.

    Rows are pre-aggregated by ``run_id`` so that long runs do not skew the join.
    """
    by = [name for name in attributes.columns if name != "run_id"]
    return sum_counts(
        compute_joint_counts(features, ["run_id"]).join(attributes, "run_id", "left"),
        by,
    )


def fit_cpts(
    counts: DataFrame, tables: Sequence[Cpt] = NETWORK, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a model from joint ``counts``. The result includes every declared cell, even unobserved ones."""
    cell_keys = F.array(*(table.cell_of_row() for table in tables))
    # Each collected list is bounded by the number of combinations of the variables.
    grouped_counts = counts.groupBy(*by).agg(
        F.collect_list(F.struct("n", cell_keys.alias("cells"))).alias("_counts")
    )
    table_rows = [
        (table_index, table.name, parents, table.outcomes)
        for table_index, table in enumerate(tables)
        for parents in table.parent_labels
    ]
    n, total = F.col("n"), F.col("total")
    estimates = (
        F.when(F.col("cpt") == t.name, t.estimate(n, total, len(t.child.values)))
        for t in tables
    )
    return (
        grouped_counts.select(
            "*",
            explode_literal_rows(
                table_rows,
                "_table int, cpt string, parents string, _outcomes array<string>",
            ),
        )
        .withColumn(
            "_counts",
            F.expr("filter(_counts, seen -> seen.cells[_table].parents = parents)"),
        )
        .withColumn("outcome", F.explode("_outcomes"))
        .withColumns(
            {
                "n": _sum_counts_where("seen.cells[_table].outcome = outcome"),
                "total": _sum_counts_where("true"),
            }
        )
        .select(*by, *CELL_KEYS, n, total, F.coalesce(*estimates).alias("p"))
    )


def _sum_counts_where(condition: str) -> Column:
    return F.expr(
        f"aggregate(_counts, 0L, (sum, seen) -> sum + if({condition}, seen.n, 0))"
    )


def fit_network(
    features: DataFrame, tables: Sequence[Cpt] = NETWORK, by: Sequence[str] = ()
) -> DataFrame:
    """Fit ``tables`` from feature rows. Each table ignores rows in which one of its own variables is null."""
    variables = list(
        dict.fromkeys(v for table in tables for v in (table.child, *table.parents))
    )
    return fit_cpts(compute_joint_counts(features, by, variables), tables, by)


def round_probabilities(model: DataFrame, decimals: int = 2) -> DataFrame:
    """Round probabilities for display. Distributions are not renormalized, so they may sum to 0.99 or 1.01."""
    return model.withColumn("p", round_half_even(F.col("p"), decimals))


def pivot_cpt(model: DataFrame, table: Cpt, columns: Sequence[str]) -> DataFrame:
    """Pivot a CPT to wide format: parent columns, ``ordinal``, ``total``, ``n`` and one column per outcome."""
    labels = F.split("parents", f"[{PARENT_SEPARATOR}]")
    outcome_columns = (
        F.max(F.when(F.col("outcome") == outcome, F.col("p"))).alias(name)
        for outcome, name in zip(table.outcomes, columns, strict=True)
    )
    return (
        model.filter(F.col("cpt") == table.name)
        .groupBy(
            *(
                labels[i].cast(parent.sql_type).alias(parent.column)
                for i, parent in enumerate(table.parents)
            ),
            F.array_position(F.lit(table.parent_labels), F.col("parents"))
            .cast("int")
            .alias("ordinal"),
            "total",
        )
        .agg(F.sum("n").alias("n"), *outcome_columns)
    )


def normalize_weights(
    cells: DataFrame, keys: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``p``: each weight divided by the total for its ``keys`` group, or 0 if that total is 0."""
    group_totals = cells.groupBy(*keys).agg(F.sum(weight_col).alias("_sum"))
    normalized_weight = F.coalesce(F.try_divide(weight_col, "_sum"), F.lit(0.0))
    return join_facts(cells, group_totals, keys).select(
        *cells.columns, normalized_weight.alias("p")
    )
