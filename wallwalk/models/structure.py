"""Bayesian network structure learning using the Bayesian information criterion (BIC)."""

import itertools
import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wallwalk.functions.classes import BUMP, DOOR, IR, WALL
from wallwalk.models.cpts import PARENT_SEPARATOR, compute_joint_counts
from wallwalk.operators.grid import explode_literal_rows, create_literal_df

NODES = {"bump": BUMP, "door": DOOR, "ir": IR, "wall": WALL}


def _enumerate_families() -> list[tuple[str, tuple[str, ...], int]]:
    """List every combination of child and parent set, with the number of free parameters in its CPT."""
    return [
        (
            child,
            parents,
            (len(NODES[child].values) - 1)
            * math.prod(len(NODES[p].values) for p in parents),
        )
        for child in NODES
        for size in range(len(NODES))
        for parents in itertools.combinations(sorted(NODES.keys() - {child}), size)
    ]


def score_families(features: DataFrame) -> DataFrame:
    """Compute the log likelihood and BIC for each of the 32 combinations of child and parent set."""
    node_values = F.map_from_arrays(
        F.lit(list(NODES)), F.array(*(node.label() for node in NODES.values()))
    )
    n, total = F.col("n"), F.col("total")
    return (
        compute_joint_counts(features)
        .select(
            "n",
            node_values.alias("values"),
            explode_literal_rows(
                _enumerate_families(), "child string, parents array<string>, free int"
            ),
        )
        .withColumns(
            {
                "given": F.expr("transform(parents, name -> values[name])"),
                "outcome": F.expr("values[child]"),
            }
        )
        .groupBy("child", "parents", "free", "given", "outcome")
        .agg(F.sum(n).alias("n"))
        .groupBy("child", "parents", "free", "given")
        .agg(F.sum(n).alias("total"), F.collect_list(n).alias("cells"))
        .withColumn(
            "fit",
            F.aggregate(
                "cells",
                F.lit(0.0),
                lambda acc, count: acc + count * F.log(count / total),
            ),
        )
        .groupBy("child", "parents", "free")
        .agg(
            F.sum("fit").alias("log_likelihood"),
            (F.sum("fit") - F.log(F.sum(total)) / 2 * F.col("free")).alias("bic"),
        )
        .drop("free")
    )


def select_best_structure(features: DataFrame) -> DataFrame:
    """Return the scored families, with ``chosen`` flagging those in the highest-scoring DAG."""
    families = sorted(
        score_families(features).collect(),
        key=lambda row: (row.child, len(row.parents), row.parents),
    )
    best_dag = _find_best_dag(families) if families else []
    rows = [
        (
            f.child,
            PARENT_SEPARATOR.join(f.parents),
            f.log_likelihood,
            f.bic,
            f in best_dag,
        )
        for f in families
    ]
    schema = "child string, parents string, log_likelihood double, bic double, chosen boolean"
    return create_literal_df(features.sparkSession, rows, schema)


def _find_best_dag(families: list[Row]) -> list[Row]:
    """Search all topological orders for the best DAG. Given an order, each node's parents are chosen independently."""

    def find_best_family(child: str, allowed_parents: tuple[str, ...]) -> Row:
        return max(
            (
                f
                for f in families
                if f.child == child and set(f.parents) <= set(allowed_parents)
            ),
            key=lambda f: f.bic,
        )

    candidate_dags = (
        [find_best_family(child, order[:index]) for index, child in enumerate(order)]
        for order in itertools.permutations(NODES)
    )
    # Round the scores so that floating-point noise does not break ties between equivalent DAGs.
    return max(
        candidate_dags, key=lambda dag: float(f"{math.fsum(f.bic for f in dag):.12g}")
    )
