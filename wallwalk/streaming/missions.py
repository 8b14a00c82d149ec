"""Streaming jobs for the two-leg mission."""

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wallwalk.functions.clock import seconds_to_micros
from wallwalk.functions.records import channel, is_kind, is_pause_press
from wallwalk.operators.control import apply_pid, trace_columns, wall_error
from wallwalk.operators.legs import (
    LEG_SCHEMA,
    SIDES,
    LegState,
    apply_collisions,
    build_leg_rows,
)
from wallwalk.operators.slices import INT64_MIN
from wallwalk.settings import Mission, PidControl
from wallwalk.stores.keyed import KeyedTable
from wallwalk.streaming.feed import Feed
from wallwalk.streaming.ordered import Columns, Tracker, lag_values, apply_tracker
from wallwalk.streaming.sinks import LiveJob, build_append_job, build_commit_job


@dataclass
class _LegTracker(Tracker):
    """Tracks the state of a run's legs. Each call returns all of the run's legs."""

    MEMORY = "legs array<array<bigint>>"
    OUTPUT = LEG_SCHEMA
    RESTATES = True

    legs: list[LegState] = field(default_factory=lambda: [LegState()])

    def __post_init__(self) -> None:
        self.legs = [LegState(*leg) for leg in self.legs]

    def advance(self, records: np.ndarray, config: Mission) -> Columns:
        self.legs = apply_collisions(
            self.legs, records["t_us"][records["is_collision"]].tolist(), config
        )
        return np.array(
            build_leg_rows(self.legs, int(records["t_us"][-1]), config), dtype=object
        ).T


def live_legs(feed: Feed, out: str, mission: Mission = Mission()) -> LiveJob:
    """Upsert each leg's latest state into the ``legs`` table. Only a run's own records can complete its leg."""
    leg_states_df = apply_tracker(
        feed, F.lit(True), {"is_collision": is_kind("bump")}, _LegTracker, mission
    )
    table = KeyedTable(
        feed.spark,
        f"{out}/legs",
        "legs",
        f"run_id bigint, {LEG_SCHEMA}",
        ("run_id", "leg"),
    )
    return build_commit_job(
        feed, leg_states_df, out, lambda batch_df, _: table.upsert(batch_df), table.read
    )


@dataclass
class _ControlTickTracker(_LegTracker):
    """Extends leg tracking with pauses, recoveries, and the current leg's unpaired reading and PID state."""

    MEMORY = (
        f"{_LegTracker.MEMORY}, presses bigint, recovers_us bigint, leg int, ticks bigint, unpaired array<double>, "
        "error_sum double, error double"
    )
    OUTPUT = "leg int, tick_no bigint, t_us bigint, ir double, error_sum double, previous_error double, doors bigint"
    RESTATES = False

    presses: int = 0
    recovers_us: int = INT64_MIN
    leg: int = 1
    ticks: int = 0
    unpaired: list[float] = field(default_factory=list)
    error_sum: float = 0.0
    error: float = 0.0

    def advance(
        self, records: np.ndarray, config: tuple[Mission, PidControl]
    ) -> Columns:
        mission, control = config
        legs, doors = self._follow_legs(records, mission)
        is_active = self._follow_activity(records, mission)
        ticks = []
        for leg, side in enumerate(SIDES, start=1):
            is_usable = is_active & (legs == leg) & ~np.isnan(records[side])
            if is_usable.any():
                ticks.append(
                    self._pair(
                        leg,
                        records[side][is_usable],
                        records["t_us"][is_usable],
                        doors[is_usable],
                        control,
                    )
                )
        return map(np.concatenate, zip(*ticks))

    def _follow_legs(
        self, records: np.ndarray, mission: Mission
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each record's leg number and the running door count within that leg."""
        collision_times = records["t_us"][records["is_collision"]].tolist()
        history = [self.legs]
        for time in collision_times:
            history.append(apply_collisions(history[-1], [time], mission))
        self.legs = history[-1]
        leg_snapshots = np.array(
            [(len(legs), legs[-1].doors, legs[-1].end_us(mission)) for legs in history]
        )
        leg, doors, end_us = leg_snapshots[np.cumsum(records["is_collision"])].T
        has_ended = records["t_us"] >= end_us
        return leg + has_ended, np.where(has_ended, 0, doors)

    def _follow_activity(self, records: np.ndarray, mission: Mission) -> np.ndarray:
        """Return a mask of the records at which the robot was neither paused nor recovering."""
        press_counts = self.presses + np.cumsum(records["is_press"])
        recovery_ends_us = np.where(
            records["is_collision"],
            records["t_us"] + seconds_to_micros(mission.recovery_s),
            self.recovers_us,
        )
        recovering_until_us = np.maximum.accumulate(recovery_ends_us)
        self.presses, self.recovers_us = press_counts[-1], recovering_until_us[-1]
        return (press_counts % 2 == 0) & (records["t_us"] >= recovering_until_us)

    def _pair(
        self,
        leg: int,
        values: np.ndarray,
        times: np.ndarray,
        doors: np.ndarray,
        control: PidControl,
    ) -> Columns:
        """Pair up a leg's next usable readings and return one control tick per completed pair."""
        if leg != self.leg:
            self.leg, self.ticks, self.unpaired, self.error_sum, self.error = (
                leg,
                0,
                [],
                0.0,
                0.0,
            )
        pair_ends = slice(1 - len(self.unpaired), None, 2)
        values = np.concatenate([self.unpaired, values])
        pairs, self.unpaired = np.split(values, [len(values) // 2 * 2])
        ir = pairs.reshape(-1, 2).mean(axis=1)
        errors = wall_error(ir, control)
        tick_numbers = self.ticks + np.arange(len(ir)) + 1
        error_sums = self.error_sum + np.cumsum(errors)
        previous_errors = lag_values(errors, self.error)
        if len(ir):
            self.ticks, self.error_sum, self.error = (
                tick_numbers[-1],
                error_sums[-1],
                errors[-1],
            )
        return (
            np.full(len(ir), leg, np.int32),
            tick_numbers,
            times[pair_ends],
            ir,
            error_sums,
            previous_errors,
            doors[pair_ends],
        )


def _side_ir_value(side: str) -> Column:
    """Return an IR record's value for ``side``. Records before the run's start belong to no leg and yield null."""
    return F.when(is_kind("ir") & (F.col("t_us") >= 0), channel(side)).cast("double")


def live_control_trace(
    feed: Feed,
    out: str,
    mission: Mission = Mission(),
    control: PidControl = PidControl(),
) -> LiveJob:
    """Append each control tick with the PID controller's output to ``trace``."""
    fields = {
        "is_collision": is_kind("bump"),
        "is_press": is_pause_press(),
        **{side: _side_ir_value(side) for side in SIDES},
    }
    ticks_df = apply_tracker(
        feed,
        is_kind("ir", "bump") | is_pause_press(),
        fields,
        _ControlTickTracker,
        (mission, control),
    )
    return build_append_job(
        feed, apply_pid(ticks_df, control).select(trace_columns()), out, "trace"
    )
