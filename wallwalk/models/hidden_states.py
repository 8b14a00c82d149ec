"""A hidden Markov model of what a robot is passing: plain wall, a doorway or an obstacle.

Each IR record is encoded as a symbol from its binned front channel and the binned excess of its side channel over
the baseline wall echo, which varies widely between runs. Collisions have a separate symbol. The model is fitted
with unsupervised Baum-Welch, and each state keeps the name it was initialized with.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wallwalk.functions.classes import BinEdge, discretize
from wallwalk.functions.clock import seconds_to_micros
from wallwalk.functions.records import valid_channel, is_kind, wall_side_channel
from wallwalk.operators import markov
from wallwalk.operators.grid import create_literal_df
from wallwalk.operators.markov import (
    HmmParams,
    compute_state_probabilities,
    normalize_last_axis,
)
from wallwalk.operators.slices import RUN_ORDER, SLICE_COLUMN, slice_and_deduplicate
from wallwalk.session import materialize, compute_partition_count

STATES = ("wall", "doorway", "obstacle")

_SIDE_EDGES = [BinEdge(value, closed=False) for value in (100, 400)]
_FRONT_EDGES = [BinEdge(value, closed=False) for value in (15, 60)]
_SIDE_LEVELS = len(_SIDE_EDGES) + 1
_FRONT_LEVELS = len(_FRONT_EDGES) + 1
_COLLISION_SYMBOL = _SIDE_LEVELS * _FRONT_LEVELS
_UNREADABLE_SYMBOL = _COLLISION_SYMBOL + 1

# Initial emission parameters per state: side level weights, front level weights and P(collision).
# A door frame gives a strong side echo, and an obstacle appears on the front channel before a collision.
_INITIAL_PARAMS = {
    "wall": ((40, 2, 1), (40, 1, 1), 0.002),
    "doorway": ((1, 4, 16), (20, 2, 1), 0.02),
    "obstacle": ((8, 1, 1), (1, 4, 4), 0.2),
}
_ROWS_PER_BATCH = 100_000

# The baseline echo is computed over time segments of this length.
_SEGMENT_US = seconds_to_micros(300)
_ECHO_FLOOR = 50


class HmmFit(NamedTuple):
    chain: HmmParams
    iterations: int
    converged: bool


def observe(readings: DataFrame) -> DataFrame:
    """Deduplicate IR and collision records and encode each as an observation ``symbol``."""
    records = readings.filter(is_kind("ir", "bump")).select(
        "run_id",
        "seq",
        "t_us",
        is_kind("bump").alias("collided"),
        F.when(is_kind("ir"), wall_side_channel()).alias("side"),
        discretize(valid_channel("front"), _FRONT_EDGES, range(_FRONT_LEVELS)).alias(
            "front_level"
        ),
        F.expr(f"t_us div {_SEGMENT_US}").alias("stretch"),
    )
    order = RUN_ORDER.sized_for(readings)
    keys = ["run_id", "stretch", SLICE_COLUMN]
    records = materialize(slice_and_deduplicate(records, order))
    # Use the harmonic mean because it is dominated by weak echoes, which come from the wall.
    echo = F.col("side") + _ECHO_FLOOR
    slice_sums = records.groupBy(*keys).agg(
        F.sum(1 / echo).alias("inverses"), F.count(echo).alias("echoes")
    )
    inverse_sum, echo_count = (
        F.sum(name).over(Window.partitionBy("run_id", "stretch"))
        for name in ("inverses", "echoes")
    )
    baselines = slice_sums.select(
        *keys, F.round(1 / F.try_divide(inverse_sum, echo_count), 6).alias("usual_echo")
    )
    side_level = discretize(
        echo - F.col("usual_echo"), _SIDE_EDGES, range(_SIDE_LEVELS)
    )
    ir_symbol = F.coalesce(
        side_level * _FRONT_LEVELS + F.col("front_level"), F.lit(_UNREADABLE_SYMBOL)
    )
    symbol = (
        F.when(F.col("collided"), _COLLISION_SYMBOL)
        .otherwise(ir_symbol)
        .cast("tinyint")
        .alias("symbol")
    )
    # The baseline is replicated per slice so that a skewed segment stays distributed across tasks in the join.
    joined = records.repartition(order.partitions, *keys).join(baselines, keys)
    return materialize(joined.select("run_id", "seq", "t_us", symbol))


def build_initial_chain() -> HmmParams:
    emission = [
        [
            *(1 - p_collision)
            * normalize_last_axis(np.outer(side_weights, front_weights).ravel()),
            p_collision,
            0.01,
        ]
        for side_weights, front_weights, p_collision in _INITIAL_PARAMS.values()
    ]
    transition = 0.85 * np.eye(len(STATES)) + 0.05
    return HmmParams(
        normalize_last_axis(np.ones(len(STATES))),
        normalize_last_axis(transition),
        normalize_last_axis(np.array(emission)),
    )


def fit_hmm(
    observations: DataFrame, max_iterations: int = 50, tolerance: float = 1e-3
) -> HmmFit:
    """Run Baum-Welch over whole runs until the log-likelihood per observation improves by less than ``tolerance``.

    Each iteration first computes the boundary messages between a run's slices, so the fit does not depend on
    how runs are sliced. Only the aggregated expected counts and log-likelihood are collected to the driver.
    """
    sorted_symbols = F.sort_array(F.collect_list(F.struct("t_us", "seq", "symbol")))[
        "symbol"
    ]
    num_partitions = compute_partition_count(observations)
    keys = ["run_id", SLICE_COLUMN]
    sliced_observations = observations.withColumn(
        SLICE_COLUMN, RUN_ORDER.slice_number(observations)
    )
    slices = materialize(
        sliced_observations.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(sorted_symbols.alias("symbols"))
    )

    chain = build_initial_chain()
    prev_mean_log_likelihood = -np.inf
    num_states = len(STATES)
    for iteration in range(1, max_iterations + 1):
        boundary_messages = markov.compute_boundary_messages(
            slices.mapInArrow(
                partial(_compute_batch_products, chain=chain), markov.PRODUCT_SCHEMA
            ),
            chain,
        )
        partial_sums = slices.join(boundary_messages, keys).mapInArrow(
            partial(_run_e_step, chain=chain), "cell bigint, weight double"
        )
        sums = [
            weight
            for _, weight in sorted(
                partial_sums.groupBy("cell").sum("weight").collect()
            )
        ]
        if not sums:
            return HmmFit(chain, 0, False)
        log_likelihood, initial_counts, transition_counts, emission_counts = np.split(
            np.array(sums), np.cumsum([1, num_states, num_states**2])
        )
        transition_counts = transition_counts.reshape(num_states, -1)
        emission_counts = emission_counts.reshape(num_states, -1)
        chain = HmmParams(
            normalize_last_axis(initial_counts + 1),
            normalize_last_axis(transition_counts + 1),
            normalize_last_axis(emission_counts + 1),
        )
        mean_log_likelihood = log_likelihood.item() / emission_counts.sum()
        if mean_log_likelihood - prev_mean_log_likelihood < tolerance:
            return HmmFit(chain, iteration, True)
        prev_mean_log_likelihood = mean_log_likelihood
    return HmmFit(chain, max_iterations, False)


def _iter_slice_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield chunks of slices with their flattened symbols and the offsets of the slice boundaries."""
    for batch in batches:
        chunk_ids = batch["symbols"].offsets.to_numpy()[:-1] // _ROWS_PER_BATCH
        for start, length in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            chunk = batch.slice(start, length)
            offsets = chunk["symbols"].offsets.to_numpy()
            yield pa.Table.from_batches([chunk]), chunk[
                "symbols"
            ].flatten().to_numpy(), offsets - offsets[0]


def _compute_batch_products(
    batches: Iterable[pa.RecordBatch], chain: HmmParams
) -> Iterator[pa.RecordBatch]:
    for slices, symbols, offsets in _iter_slice_batches(batches):
        products = markov.compute_slice_products(symbols, offsets, chain)
        yield from slices.select(["run_id", SLICE_COLUMN]).append_column(
            "product", products
        ).to_batches()


def _run_e_step(
    batches: Iterable[pa.RecordBatch], chain: HmmParams
) -> Iterator[pa.RecordBatch]:
    for slices, symbols, offsets in _iter_slice_batches(batches):
        sums = _expected_counts(slices, symbols, offsets, chain)
        yield pa.record_batch({"cell": np.arange(len(sums)), "weight": sums})


def _expected_counts(
    slices: pa.Table, symbols: np.ndarray, offsets: np.ndarray, chain: HmmParams
) -> np.ndarray:
    """Return a flat array of the log-likelihood and the expected initial state, transition and emission counts."""
    entry_messages, exit_messages = (
        markov.from_list_array(slices[name]).repeat(np.diff(offsets), axis=0)
        for name in ("_entry", "_exit")
    )
    first_indices = offsets[:-1]
    last_indices = offsets[1:] - 1
    steps = chain.steps(symbols)
    emission_probs = chain.emission.T[symbols]
    predicted = markov.forward_pass(steps, offsets, entry_messages)
    backward = markov.backward_pass(steps, offsets, exit_messages)
    forward = predicted * emission_probs
    posterior = normalize_last_axis(predicted * backward)

    next_backward = np.roll(backward, -1, axis=0)
    next_backward[last_indices] = exit_messages[last_indices]
    weights = 1 / np.einsum("ni,ni->n", forward @ chain.transition, next_backward)
    weights[last_indices[slices["_closes"].to_numpy()]] = 0
    transition_counts = chain.transition * np.einsum(
        "n,ni,nj->ij", weights, forward, next_backward
    )
    emission_counts = [
        np.bincount(symbols, state_posterior, chain.emission.shape[1])
        for state_posterior in posterior.T
    ]
    initial_counts = posterior[first_indices[slices["_opens"].to_numpy()]].sum(axis=0)
    return np.concatenate(
        [
            [np.log(forward.sum(axis=1)).sum()],
            initial_counts,
            transition_counts.ravel(),
            *emission_counts,
        ]
    )


def label_states(observations: DataFrame, chain: HmmParams) -> DataFrame:
    """Return each observation's most likely ``state`` and the posterior of every state, given the whole run."""
    probability_cols = [f"p_{state}" for state in STATES]
    posteriors = compute_state_probabilities(
        observations, chain, probability_cols, smooth=True
    )
    argmax_position = F.array_position(
        F.array(*probability_cols), F.greatest(*probability_cols)
    ).cast("int")
    return posteriors.select(
        "run_id",
        "seq",
        "t_us",
        F.element_at(F.lit(list(STATES)), argmax_position).alias("state"),
        *probability_cols,
    )


def hmm_fit_to_dataframe(spark: SparkSession, fit: HmmFit) -> DataFrame:
    """Convert a fitted HMM to a DataFrame with one row per state, for saving."""
    chain = fit.chain
    rows = zip(
        STATES,
        chain.initial.tolist(),
        chain.transition.tolist(),
        chain.emission.tolist(),
    )
    model = create_literal_df(
        spark,
        rows,
        "state string, initial double, transition array<double>, emission array<double>",
    )
    return model.withColumns(
        {"iterations": F.lit(fit.iterations), "converged": F.lit(fit.converged)}
    )
