"""Tracking the wall distance from IR alone with a Bayes filter."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.classes import (
    IR,
    IR_EDGES,
    WALL,
    WALL_EDGES,
    WALL_PROBABILITY_COLUMNS,
    discretize,
)
from wallwalk.operators.cleaning import clean_telemetry
from wallwalk.operators.markov import (
    HmmParams,
    compute_state_probabilities,
    normalize_last_axis,
)
from wallwalk.operators.running import previous, with_running_aggregates
from wallwalk.session import materialize


def filter_wall_distance(telemetry: DataFrame) -> DataFrame:
    """Return each cleaned row's distribution over the wall classes, given the IR classes of its run so far.

    The transition and emission probabilities are first estimated from the same rows.
    """
    discretized = clean_telemetry(telemetry).select(
        "run_id",
        "seq",
        "t_us",
        discretize(F.col("ir"), IR_EDGES, range(len(IR.values))).alias("symbol"),
        discretize(F.col("distance"), WALL_EDGES, range(len(WALL.values))).alias(
            "wall"
        ),
    )
    lagged = materialize(
        with_running_aggregates(
            discretized, {"wall_before": previous(F.col("wall"))}, drop_repeats=True
        )
    )
    observations = lagged.select("run_id", "seq", "t_us", "symbol")
    return compute_state_probabilities(
        observations, _learn_chain(lagged), WALL_PROBABILITY_COLUMNS
    ).drop("t_us")


def _learn_chain(df: DataFrame) -> HmmParams:
    """Fit Laplace-smoothed HMM parameters from at most 60 joint counts of previous wall, wall and IR class."""
    n_states = len(WALL.values)
    transitions = np.ones((n_states, n_states))
    emissions = np.ones((n_states, len(IR.values)))
    for previous_wall, wall, symbol, count in (
        df.groupBy("wall_before", "wall", "symbol").count().collect()
    ):
        emissions[wall, symbol] += count
        if previous_wall is not None:
            transitions[previous_wall, wall] += count
    return HmmParams(
        normalize_last_axis(np.ones(n_states)),
        normalize_last_axis(transitions),
        normalize_last_axis(emissions),
    )
