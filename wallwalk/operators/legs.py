"""Segmentation of runs into the legs of the two-leg mission.

A leg counts doors from collisions and ends once the quiet period passes with exactly the required door count.
This is a small state machine, and a slice of a run has only a few distinct start states, defined by the door
count so far and the first collision that may count as another door. Each slice is simulated from every start
state, and the outcomes that match the actual state are then merged in order along the run.
"""

import bisect
import itertools
from collections.abc import Sequence
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wallwalk.functions.records import is_kind
from wallwalk.operators.cooldown import MIN_SPACINGS_PER_SLICE
from wallwalk.operators.grid import explode_literal_rows
from wallwalk.operators.slices import (
    INT64_MIN,
    INT64_MAX,
    SLICE_COLUMN,
    Order,
    first_copy_mask,
    map_slices,
    map_summaries,
)
from wallwalk.settings import Mission

SIDES = ("right", "left")

LEG_SCHEMA = "leg int, side string, start_us bigint, end_us bigint, doors bigint, collisions bigint, status string"

# An outcome applies if the slice starts with doors_before doors and a cooldown that expires between _from and _to.
_OUTCOME_SCHEMA = (
    f"run_id bigint, {SLICE_COLUMN} bigint, first_us bigint, doors_before bigint, _from bigint, _to bigint, "
    "tallies array<array<bigint>>"
)


class LegState(NamedTuple):
    """Running counts and timestamps for one leg."""

    doors: int = 0
    collisions: int = 0
    next_door_us: int = INT64_MIN
    last_collision_us: int = INT64_MIN

    def end_us(self, mission: Mission) -> int:
        """Return the time the leg ends unless another collision occurs first."""
        return (
            self.last_collision_us + mission.quiet_us
            if self.doors == mission.doors_per_leg
            else INT64_MAX
        )


def advance_legs(
    legs: Sequence[LegState], now_us: int, mission: Mission
) -> list[LegState]:
    """Start the next leg if the current one has ended."""
    should_advance = len(legs) < len(SIDES) and now_us >= legs[-1].end_us(mission)
    return [*legs, LegState()] if should_advance else list(legs)


def apply_collisions(
    legs: Sequence[LegState], times: Sequence[int], mission: Mission
) -> list[LegState]:
    """Return the leg states after applying the collisions at ``times``, which must be sorted."""
    legs, i = list(legs), 0
    while i < len(times):
        legs = advance_legs(legs, times[i], mission)
        if times[i] >= legs[-1].end_us(mission):
            break
        doors, collisions, next_door_us, _ = legs[-1]
        if times[i] >= next_door_us:
            doors = doors + 1
            next_door_us = times[i] + mission.spacing_us
        # The leg can only end after a collision at its last door. Otherwise, skip ahead to the next door.
        stop = (
            i + 1
            if doors == mission.doors_per_leg
            else bisect.bisect_left(times, next_door_us, i)
        )
        legs[-1] = LegState(doors, collisions + stop - i, next_door_us, times[stop - 1])
        i = stop
    return legs


def build_leg_rows(
    legs: Sequence[LegState], last_record_us: int, mission: Mission
) -> list[tuple]:
    """Build ``LEG_SCHEMA`` rows for a run whose last record is at ``last_record_us``."""
    rows, start_us = [], 0
    for leg_no, leg in enumerate(advance_legs(legs, last_record_us, mission), start=1):
        if last_record_us >= leg.end_us(mission):
            end_us, status = leg.end_us(mission), "completed"
        else:
            end_us = None
            status = "overrun" if leg.doors > mission.doors_per_leg else "open"
        rows.append(
            (
                leg_no,
                SIDES[leg_no - 1],
                start_us,
                end_us,
                leg.doors,
                leg.collisions,
                status,
            )
        )
        start_us = end_us
    return rows


def segment_legs(readings: DataFrame, mission: Mission = Mission()) -> DataFrame:
    """Return one row per leg of each run, with status ``completed``, ``overrun`` (too many doors) or ``open``."""
    outcome_schema = StructType.fromDDL(_OUTCOME_SCHEMA)
    leg_schema = StructType.fromDDL(f"run_id bigint, {LEG_SCHEMA}")
    order = Order(least_width=MIN_SPACINGS_PER_SLICE * mission.spacing_us)
    simulate = partial(
        _simulate_slices, mission=mission, schema=to_arrow_schema(outcome_schema)
    )
    outcomes = map_slices(
        readings.where(is_kind("bump")).select("run_id", "seq", "t_us"),
        simulate,
        outcome_schema,
        order,
    )
    runs = readings.groupBy("run_id").agg(
        F.max("t_us").alias("first_us"), F.bool_or(is_kind("bump")).alias("collided")
    )
    run_ends = runs.where("collided").select(
        "run_id", "first_us", F.lit(INT64_MAX).alias(SLICE_COLUMN)
    )
    merge_outcomes = partial(
        _merge_slice_outcomes, mission=mission, schema=to_arrow_schema(leg_schema)
    )
    simulated_legs = map_summaries(
        outcomes.unionByName(run_ends, allowMissingColumns=True),
        merge_outcomes,
        leg_schema,
    )
    default_open_leg = explode_literal_rows(
        build_leg_rows([LegState()], 0, mission), LEG_SCHEMA
    )
    return simulated_legs.union(
        runs.where("NOT collided AND first_us IS NOT NULL").select(
            "run_id", default_open_leg
        )
    )


def _simulate_slices(
    rows: pa.Table, bounds: np.ndarray, mission: Mission, schema: pa.Schema
) -> pa.Table:
    """Compute one outcome per slice of collisions and possible start state."""
    run_ids, slice_ids, seqs, all_times = (
        rows[name].to_numpy() for name in ("run_id", SLICE_COLUMN, "seq", "t_us")
    )
    is_first_copy = first_copy_mask(seqs, bounds)
    outcomes = []
    for start, stop in itertools.pairwise(bounds):
        slice_id = int(slice_ids[start])
        times = all_times[start:stop][is_first_copy[start:stop]].tolist()
        for doors, low, high in _enumerate_start_states(times, slice_id, mission):
            leg_states = apply_collisions(
                [LegState(doors, 0, low, times[0])], times, mission
            )
            outcomes.append(
                (run_ids[start], slice_id, times[0], doors, low, high, leg_states)
            )
    return pa.table(list(zip(*outcomes)), schema=schema)


def _enumerate_start_states(
    times: list[int], slice_id: int, mission: Mission
) -> list[tuple[int, int, int]]:
    """List each combination of door count and incoming cooldown expiry range. All overrun counts share one state."""
    if slice_id == 0:
        return [(0, INT64_MIN, INT64_MAX)]
    breakpoints = sorted(
        set(times[: bisect.bisect_left(times, times[0] + mission.spacing_us)])
    )
    expiry_ranges = list(
        zip([INT64_MIN, *(time + 1 for time in breakpoints)], [*breakpoints, INT64_MAX])
    )
    return [
        (doors, *expiry_range)
        for doors in range(mission.doors_per_leg + 2)
        for expiry_range in expiry_ranges
    ]


def _merge_slice_outcomes(
    outcomes: pa.Table, _: np.ndarray, mission: Mission, schema: pa.Schema
) -> pa.Table:
    """Fold each run's slice outcomes into leg rows. A sentinel row after the last slice holds the run's end time."""
    records = (
        record for batch in outcomes.to_batches() for record in batch.to_pylist()
    )
    rows, legs = [], [LegState()]
    for (run_id, slice_id), candidates in itertools.groupby(
        records, key=itemgetter("run_id", SLICE_COLUMN)
    ):
        if slice_id == INT64_MAX:
            rows += [
                (run_id, *leg)
                for leg in build_leg_rows(legs, next(candidates)["first_us"], mission)
            ]
            legs = [LegState()]
        else:
            legs = _apply_slice_outcome(legs, list(candidates), mission)
    return pa.table(list(zip(*rows)), schema=schema)


def _apply_slice_outcome(
    legs: list[LegState], candidates: list[dict], mission: Mission
) -> list[LegState]:
    """Return the leg states after a slice, using the outcome whose start state matches the current state."""
    first_us = candidates[0]["first_us"]
    *finished, leg = advance_legs(legs, first_us, mission)
    if first_us >= leg.end_us(mission):
        return legs
    doors = min(leg.doors, mission.doors_per_leg + 1)
    outcome = next(
        c
        for c in candidates
        if c["doors_before"] == doors and c["_from"] <= leg.next_door_us <= c["_to"]
    )
    simulated_leg, *later_legs = (LegState(*values) for values in outcome["tallies"])
    merged_leg = LegState(
        leg.doors + simulated_leg.doors - doors,
        leg.collisions + simulated_leg.collisions,
        max(leg.next_door_us, simulated_leg.next_door_us),
        simulated_leg.last_collision_us,
    )
    return [*finished, merged_leg, *later_legs][: len(SIDES)]
