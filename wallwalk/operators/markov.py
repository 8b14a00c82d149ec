"""Exact inference in a hidden Markov chain over runs of any length.

Each observation acts on the state distribution as a small matrix, and matrix products are associative. So a
slice is summarized by the product of its matrices, the products are chained along the run, and every slice is
then finished on its own from what it is handed.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wallwalk.operators.slices import RUN_ORDER, SLICE, map_slices, map_summaries

_SLICE_COLUMNS = f"run_id bigint, {SLICE} bigint"
PRODUCT_COLUMNS = f"{_SLICE_COLUMNS}, product array<double>"


@dataclass(frozen=True)
class Chain:
    """P(first state), P(next state | state) and P(symbol | state). All must be positive."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def steps(self, symbols: np.ndarray) -> np.ndarray:
        """For each observation, the matrix that takes it into account and moves on to the next."""
        return self.emission.T[symbols, :, None] * self.transition


def state_probabilities(
    observations: DataFrame, chain: Chain, names: Sequence[str], smooth: bool = False
) -> DataFrame:
    """Replace the column ``symbol`` by one column per state, from the run's observations so far.

    With ``smooth``, later observations count too. ``observations`` is counted, read twice and must have no repeats.
    """
    order = RUN_ORDER.sized_for(observations)
    products = map_slices(
        observations, partial(_products_of_rows, chain=chain), PRODUCT_COLUMNS, order
    )
    handed = hand_over(products, chain)
    schema = observations.drop("symbol").schema.toNullable()
    kept = schema.names.copy()
    for name in names:
        schema.add(name, "double")
    rows = order.sliced(observations).join(handed, ["run_id", SLICE])
    return map_slices(
        rows,
        partial(_finish_slices, chain=chain, smooth=smooth, kept=kept, names=names),
        schema,
        order,
    )


def slice_products(symbols: np.ndarray, bounds: np.ndarray, chain: Chain) -> pa.Array:
    """The product of each slice's matrices."""
    return _to_lists(
        _running_products(chain.steps(symbols), _flags(bounds[:-1], len(symbols)))[
            bounds[1:] - 1
        ]
    )


def hand_over(products: DataFrame, chain: Chain) -> DataFrame:
    """From ``PRODUCT_COLUMNS`` to what each slice needs to know of the rest of its run.

    ``_entry`` is P(state | earlier slices) and ``_exit`` is P(later slices | the next state) up to a factor.
    ``_opens`` and ``_closes`` mark the run's first and last slice.
    """
    schema = f"{_SLICE_COLUMNS}, _entry array<double>, _exit array<double>, _opens boolean, _closes boolean"
    return map_summaries(products, partial(_hand_over, chain=chain), schema)


def predictions(steps: np.ndarray, bounds: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """P(state | earlier observations) at each row, given that at the start of each row's slice."""
    first = _flags(bounds[:-1], len(steps))
    before = np.roll(_running_products(steps, first), 1, axis=0)
    before[first] = np.eye(steps.shape[1])
    return unit_sum((entry[..., None, :] @ before)[:, 0])


def likelihoods(
    steps: np.ndarray, bounds: np.ndarray, beyond: np.ndarray
) -> np.ndarray:
    """P(this and later observations | state) at each row up to a factor, given that beyond each row's slice."""
    last = _flags(bounds[1:] - 1, len(steps))
    onward = _running_products(steps[::-1].transpose(0, 2, 1), last[::-1])[::-1]
    return unit_sum((beyond[..., None, :] @ onward)[:, 0])


def unit_sum(weights: np.ndarray) -> np.ndarray:
    """Rescale along the last axis."""
    return weights / np.einsum("...i->...", weights)[..., None]


def _flags(places: np.ndarray, length: int) -> np.ndarray:
    flags = np.zeros(length, dtype=bool)
    flags[places] = True
    return flags


def _running_products(matrices: np.ndarray, restarts: np.ndarray) -> np.ndarray:
    """Cumulative products that begin anew at ``restarts``, rescaled so that they never underflow.

    Multiplying neighbours pairwise halves the problem, which keeps the work linear and vectorized.
    """
    if len(matrices) == 1:
        return matrices

    def extend(earlier: np.ndarray, later: slice) -> np.ndarray:
        products = earlier[: len(restarts[later])] @ matrices[later]
        products[restarts[later]] = matrices[later][restarts[later]]
        return products / np.einsum("nij->n", products)[:, None, None]

    odd, even = slice(1, None, 2), slice(2, None, 2)
    result = matrices.copy()
    result[odd] = _running_products(
        extend(matrices[::2], odd), restarts[:-1:2] | restarts[odd]
    )
    result[even] = extend(result[odd], even)
    return result


def _to_lists(values: np.ndarray) -> pa.Array:
    width = values[0].size
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, width, dtype=np.int32), values.ravel()
    )


def from_lists(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _products_of_rows(rows: pa.Table, bounds: np.ndarray, chain: Chain) -> pa.Table:
    products = slice_products(rows["symbol"].to_numpy(), bounds, chain)
    return (
        rows.select(["run_id", SLICE])
        .take(bounds[:-1])
        .append_column("product", products)
    )


def _hand_over(summaries: pa.Table, bounds: np.ndarray, chain: Chain) -> pa.Table:
    states = len(chain.initial)
    products = from_lists(summaries["product"]).reshape(-1, states, states)
    entries = predictions(products, bounds, chain.initial)
    exits = likelihoods(products, bounds, np.ones(states))
    exits = np.roll(exits, -1, axis=0)
    exits[bounds[1:] - 1] = 1.0
    ends = {
        "_opens": _flags(bounds[:-1], len(summaries)),
        "_closes": _flags(bounds[1:] - 1, len(summaries)),
    }
    keys = {name: summaries[name] for name in ("run_id", SLICE)}
    return pa.table(
        {**keys, "_entry": _to_lists(entries), "_exit": _to_lists(exits), **ends}
    )


def _finish_slices(
    rows: pa.Table,
    bounds: np.ndarray,
    chain: Chain,
    smooth: bool,
    kept: Sequence[str],
    names: Sequence[str],
) -> pa.Table:
    symbols = rows["symbol"].to_numpy()
    steps = chain.steps(symbols)
    evidence = (
        likelihoods(steps, bounds, from_lists(rows["_exit"]))
        if smooth
        else chain.emission.T[symbols]
    )
    shares = unit_sum(predictions(steps, bounds, from_lists(rows["_entry"])) * evidence)
    return pa.table(
        list(itertools.chain(rows.select(kept).columns, shares.T)), [*kept, *names]
    )
