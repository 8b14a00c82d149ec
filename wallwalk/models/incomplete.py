"""Fit the network to rows with missing values using expectation maximization (EM).

Rows with the same observed classes and the same missing variables are equivalent. Spark counts these patterns
(at most 300) in one pass, and the EM iterations run on the driver using only those counts.
"""

import numpy as np
from pyspark.sql import DataFrame

from wallwalk.functions.classes import IR, VARIABLES
from wallwalk.models.cpts import (
    BUMPS_GIVEN_DOOR,
    DOOR_PRIOR,
    WALL_GIVEN_IR_AND_DOOR,
    Cpt,
    list_declared_cells,
    compute_joint_counts,
)
from wallwalk.operators.grid import create_literal_df

_TABLES = (DOOR_PRIOR, Cpt("ir", IR), BUMPS_GIVEN_DOOR, WALL_GIVEN_IR_AND_DOOR)

# Each table's einsum subscripts (d = door, b = bump class, i = IR class, w = wall class) and smoothing pseudocount.
_EINSUM_SUBSCRIPTS = ("d", "i", "db", "idw")
_PSEUDOCOUNTS = (0, 0, 1, 1)


def fit_with_missing_values(evidence: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit P(door), P(IR), P(bumps | door) and P(wall | IR, door), returning cells with expected counts ``n``."""
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    patterns = compute_joint_counts(evidence).collect()
    pattern_counts = np.array([pattern["n"] for pattern in patterns], dtype=float)
    completion_masks = np.zeros(
        (len(patterns), *(len(variable.values) for variable in VARIABLES))
    )
    for mask, pattern in zip(completion_masks, patterns):
        observed = ((variable, pattern[variable.column]) for variable in VARIABLES)
        mask[
            tuple(
                slice(None) if value is None else v.values.index(value)
                for v, value in observed
            )
        ] = 1

    joint = np.ones(completion_masks.shape[1:])
    for _ in range(iterations):
        likelihoods = np.einsum("pdbiw,dbiw->p", completion_masks, joint)
        expected_counts = joint * np.einsum(
            "pdbiw,p->dbiw", completion_masks, pattern_counts / likelihoods
        )
        table_counts = [
            np.einsum(f"dbiw->{axes}", expected_counts) for axes in _EINSUM_SUBSCRIPTS
        ]
        table_probs = [
            _normalize_counts(n + pseudocount)
            for n, pseudocount in zip(table_counts, _PSEUDOCOUNTS)
        ]
        joint = np.einsum(f"{','.join(_EINSUM_SUBSCRIPTS)}->dbiw", *table_probs)

    cells = []
    for table, n, p in zip(_TABLES, table_counts, table_probs):
        outcome_slice = slice(-len(table.outcomes), None)
        values = zip(
            n[..., outcome_slice].ravel().tolist(),
            p[..., outcome_slice].ravel().tolist(),
        )
        cells += [
            (*cell, *value)
            for cell, value in zip(list_declared_cells([table]), values, strict=True)
        ]
    return create_literal_df(
        evidence.sparkSession,
        cells,
        "cpt string, parents string, outcome string, n double, p double",
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize along the last axis, falling back to a uniform distribution where the total is zero."""
    totals = counts.sum(axis=-1, keepdims=True)
    return np.divide(
        counts,
        totals,
        out=np.full(counts.shape, 1 / counts.shape[-1]),
        where=totals > 0,
    )
