"""Debouncing of events, so that each kept event is a minimum interval after the last *kept* one.

Every decision depends on the previous one, which no window function can express. However, the only state a
slice needs from earlier slices is when the incoming cooldown expires, so only a few events near its start can
be the first one kept. Each slice builds a candidate chain of kept events from each of them, the correct chain
is resolved from the chains' last rows alone, and a join selects its events. The result is exact.
"""

import itertools
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wallwalk.functions.clock import seconds_to_micros
from wallwalk.operators.slices import (
    INT64_MIN,
    RUN_ORDER,
    SLICE_COLUMN,
    Order,
    map_slices,
    map_summaries,
)
from wallwalk.session import materialize

# In a slice as short as the spacing, every event would start a candidate chain.
MIN_SPACINGS_PER_SLICE = 4

# A chain is selected if the incoming cooldown expires between _from and _to, inclusive.
_CHAIN_SCHEMA = f"{SLICE_COLUMN} bigint, _from bigint, _to bigint, _step bigint, _ends_chain boolean"


def debounce(
    events: DataFrame,
    spacing_us: Column | int,
    row_number_col: str,
    order: Order = RUN_ORDER,
) -> DataFrame:
    """Keep a sequence's first event, then each event at least ``spacing_us`` after the last kept one.

    Kept events are numbered from 1 in ``row_number_col``. Dropped events do not extend the cooldown, and a
    duplicate row is never kept twice. The spacing may be a column that is constant within a sequence; ``order``
    should then have a ``least_width`` of several times the largest spacing.
    """
    rows = events.withColumn("_spacing", F.lit(spacing_us).cast("bigint"))
    if isinstance(spacing_us, int):
        order = replace(order, least_width=MIN_SPACINGS_PER_SLICE * spacing_us)
    build_chains = partial(_build_candidate_chains, axis=order.axis)
    chain_schema = StructType(
        [*rows.schema.toNullable(), *StructType.fromDDL(_CHAIN_SCHEMA)]
    )
    chains = materialize(map_slices(rows, build_chains, chain_schema, order))

    cooldown_end = (F.col(order.axis) + F.col("_spacing")).alias("_reopens")
    chain_ends = chains.filter("_ends_chain").select(
        *order.keys, SLICE_COLUMN, "_from", "_to", "_step", cooldown_end
    )
    state_schema = StructType(
        [chain_ends.schema[key] for key in (*order.keys, SLICE_COLUMN)]
    )
    state_schema = state_schema.add("_opens", "long").add("_kept_before", "long")
    start_states = map_summaries(
        chain_ends, partial(_resolve_chains, keys=order.keys), state_schema, order
    )
    return (
        chains.join(start_states, [*order.keys, SLICE_COLUMN])
        .filter("_opens BETWEEN _from AND _to")
        .select(
            *events.columns,
            (F.col("_kept_before") + F.col("_step")).alias(row_number_col),
        )
    )


def throttle(events: DataFrame, interval_s: float, row_number_col: str) -> DataFrame:
    """Keep at most one event per ``interval_s`` seconds, starting one interval after the run begins."""
    interval_us = seconds_to_micros(interval_s)
    return debounce(
        events.filter(F.col("t_us") >= interval_us), interval_us, row_number_col
    )


def _build_candidate_chains(rows: pa.Table, bounds: np.ndarray, axis: str) -> pa.Table:
    """Return every event that could be kept, with the range of incoming cooldown expiry times for which it is."""
    times, spacing, slice_ids = (
        rows[name].to_numpy() for name in (axis, "_spacing", SLICE_COLUMN)
    )
    if spacing.min() < 1:
        raise ValueError("the spacing between kept events must be positive")
    slice_end = np.repeat(bounds[1:], np.diff(bounds))

    # Clipping gaps to the spacing puts all slices on one monotonic axis, so a single searchsorted call covers them.
    monotonic_times = np.cumsum(np.clip(np.diff(times, prepend=times[0]), 0, spacing))
    successor = np.searchsorted(monotonic_times, monotonic_times + spacing)

    # An event is the first one kept if the incoming cooldown expires in (previous event's time, its own time].
    min_expiry = np.roll(times, 1) + 1
    max_expiry = np.repeat(times[bounds[:-1]], np.diff(bounds)) + spacing
    is_chain_start = (slice_ids > 0) & (min_expiry <= np.minimum(times, max_expiry))
    is_chain_start[bounds[:-1]] = True
    min_expiry[bounds[:-1]] = INT64_MIN

    frontier = np.flatnonzero(is_chain_start)
    low, high = min_expiry[frontier], times[frontier]
    steps = []
    while frontier.size:
        has_next = successor[frontier] < slice_end[frontier]
        steps.append(
            (frontier, low, high, np.full(frontier.size, len(steps) + 1), ~has_next)
        )
        # Chains that reach the same event have adjacent ranges, so merge them into one.
        frontier, first_idx, counts = np.unique(
            successor[frontier[has_next]], return_index=True, return_counts=True
        )
        low = low[has_next][first_idx]
        high = high[has_next][first_idx + counts - 1]

    row_indices, *chain_columns = map(np.concatenate, zip(*steps))
    result = rows.take(row_indices)
    return pa.table(
        [*result.columns, *chain_columns],
        [*result.column_names, "_from", "_to", "_step", "_ends_chain"],
    )


def _resolve_chains(
    ends: pa.Table, bounds: np.ndarray, keys: tuple[str, ...]
) -> pa.Table:
    """Return the incoming cooldown expiry and the count of earlier kept events for each slice that keeps any."""
    slice_ids, low, high, steps, cooldown_ends = (
        ends[name].to_numpy().tolist()
        for name in (SLICE_COLUMN, "_from", "_to", "_step", "_reopens")
    )
    selected = []
    for start, stop in itertools.pairwise(bounds.tolist()):
        expiry = INT64_MIN
        kept_count = 0
        resolved_slice = None
        for i in range(start, stop):
            if slice_ids[i] != resolved_slice and low[i] <= expiry <= high[i]:
                selected.append((i, expiry, kept_count))
                expiry = cooldown_ends[i]
                kept_count = kept_count + steps[i]
                resolved_slice = slice_ids[i]
    row_indices, expiries, kept_before = np.array(selected, dtype=np.int64).T
    result = ends.select([*keys, SLICE_COLUMN]).take(row_indices)
    return result.append_column("_opens", pa.array(expiries)).append_column(
        "_kept_before", pa.array(kept_before)
    )
