"""Streaming jobs for door detection and telemetry collection."""

import math
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wallwalk.functions.clock import seconds_to_micros
from wallwalk.functions.geometry import POSE_COLUMNS, pose_or_origin
from wallwalk.functions.numeric import nan_to_null
from wallwalk.functions.records import channel, is_kind, is_right_bump
from wallwalk.operators.detection import right_ir
from wallwalk.operators.odometry import (
    DOOR_PASSED_MM,
    UM_PER_MM,
    has_valid_position,
    offset_to_um,
    is_on_door_path,
)
from wallwalk.operators.slices import INT64_MIN
from wallwalk.settings import (
    SCORE_JUMP,
    SCORE_JUMP_AND_BUMP,
    SCORE_JUMP_AND_QUICK_BUMPS,
    SCORE_NO_JUMP,
    Collector,
    Detector,
    Mission,
)
from wallwalk.sources.run_logs import write_run_logs
from wallwalk.stores.appended import AppendOnlyTable
from wallwalk.streaming.feed import Feed
from wallwalk.streaming.ordered import (
    Columns,
    Tracker,
    lookup_as_of,
    lag_values,
    apply_tracker,
)
from wallwalk.streaming.sinks import LiveJob, build_append_job, build_commit_job


@dataclass
class _CooldownTracker(Tracker):
    """Throttles events by tracking the end of the current cooldown and the number of events kept."""

    MEMORY = "opens_us bigint, kept bigint"

    opens_us: int = INT64_MIN
    kept: int = 0

    def keep(self, times: np.ndarray, spacing_us: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ordinals of the events at least ``spacing_us`` after the previous kept event."""
        indices = []
        while (index := times.searchsorted(self.opens_us)) < len(times):
            indices.append(index)
            self.opens_us = times[index] + spacing_us
        event_numbers = np.arange(len(indices)) + self.kept + 1
        self.kept += len(indices)
        return np.array(indices, dtype=int), event_numbers


@dataclass
class _FrontSampleTracker(_CooldownTracker):
    OUTPUT = "sample_no bigint, seq bigint, t_us bigint, front bigint"

    def advance(self, records: np.ndarray, config: Collector) -> Columns:
        indices, sample_numbers = self.keep(
            records["t_us"], seconds_to_micros(config.front_every_s)
        )
        return sample_numbers, *(
            records[name][indices] for name in ("seq", "t_us", "front")
        )


def live_front_samples(
    feed: Feed, out: str, collector: Collector = Collector()
) -> LiveJob:
    """Append each run's front distance to ``samples``, at most once per sampling interval."""
    condition = (
        is_kind("ir")
        & channel("front").isNotNull()
        & (F.col("t_us") >= seconds_to_micros(collector.front_every_s))
    )
    samples_df = apply_tracker(
        feed, condition, {"front": channel("front")}, _FrontSampleTracker, collector
    )
    return build_append_job(feed, samples_df, out, "samples")


@dataclass
class _IrDoorTracker(_CooldownTracker):
    """Detects doors from IR jumps, tracking the last IR value, the last bump time and the jump score set by prior bumps."""

    MEMORY = (
        f"{_CooldownTracker.MEMORY}, ir bigint, bumped_us bigint, jump_score double"
    )
    OUTPUT = "door_no bigint, seq bigint, t_us bigint, score double"

    ir: int | None = None
    bumped_us: int | None = None
    jump_score: float = SCORE_JUMP

    def advance(self, records: np.ndarray, config: Detector) -> Columns:
        reading_indices = np.flatnonzero(records["is_reading"])
        bump_indices = np.flatnonzero(records["is_bump"])
        readings = records[reading_indices]
        bump_times = records["t_us"][bump_indices]

        is_quick_bump = bump_times - lag_values(
            bump_times, self.bumped_us
        ) < seconds_to_micros(config.quick_bumps_s)
        is_quick_bump[:1] &= self.bumped_us is not None
        jump_scores = np.where(
            is_quick_bump, SCORE_JUMP_AND_QUICK_BUMPS, SCORE_JUMP_AND_BUMP
        )
        is_jump = (
            readings["ir"] - lag_values(readings["ir"], self.ir) > config.jump_threshold
        )
        is_jump[:1] &= self.ir is not None
        scores = np.where(
            is_jump,
            lookup_as_of(reading_indices, bump_indices, jump_scores, self.jump_score),
            SCORE_NO_JUMP,
        )
        if len(bump_times):
            self.bumped_us, self.jump_score = bump_times[-1], jump_scores[-1]
        if len(readings):
            self.ir = readings["ir"][-1]

        candidate_indices = np.flatnonzero(scores >= config.min_score)
        kept_indices, door_numbers = self.keep(
            readings["t_us"][candidate_indices], config.spacing_us
        )
        door_indices = candidate_indices[kept_indices]
        return (
            door_numbers,
            readings["seq"][door_indices],
            readings["t_us"][door_indices],
            scores[door_indices],
        )


def _detector_fields() -> dict[str, Column]:
    return {
        "is_reading": right_ir().isNotNull(),
        "ir": F.zeroifnull(right_ir()),
        "is_bump": is_right_bump(),
    }


def live_ir_doors(feed: Feed, out: str, detector: Detector = Detector()) -> LiveJob:
    """Append the doors detected from IR jumps to ``doors``."""
    doors_df = apply_tracker(
        feed,
        right_ir().isNotNull() | is_right_bump(),
        _detector_fields(),
        _IrDoorTracker,
        detector,
    )
    return build_append_job(feed, doors_df, out, "doors")


@dataclass
class _SnapshotTracker(_IrDoorTracker):
    """Runs the door detector and emits each tick's snapshot once a record at or after that tick is processed."""

    MEMORY = f"{_IrDoorTracker.MEMORY}, next_tick_us bigint, bumps bigint, pose array<double>"
    OUTPUT = "t_us bigint, bumps bigint, doors bigint, ir double, x double, y double, heading double"

    next_tick_us: int = 0
    bumps: int = 0
    pose: list[float] = field(default_factory=lambda: [0.0] * len(POSE_COLUMNS))

    def advance(
        self, records: np.ndarray, config: tuple[Collector, Detector]
    ) -> Columns:
        collector, detector = config
        tick_us = seconds_to_micros(collector.tick_s)
        ticks = np.arange(self.next_tick_us, records["t_us"][-1] + 1, tick_us)
        readings, bumps, poses = (
            records[records[flag]] for flag in ("is_reading", "is_bump", "is_pose")
        )

        ir = lookup_as_of(
            ticks,
            readings["t_us"],
            readings["ir"],
            math.nan if self.ir is None else float(self.ir),
        )
        pose = [
            lookup_as_of(ticks, poses["t_us"], poses[name], previous)
            for name, previous in zip(POSE_COLUMNS, self.pose)
        ]
        bump_counts = self.bumps + bumps["t_us"].searchsorted(ticks, side="right")
        previous_door_count = self.kept
        _, _, door_times, _ = super().advance(records, detector)

        self.next_tick_us += len(ticks) * tick_us
        self.bumps += len(bumps)
        if len(poses):
            self.pose = [poses[name][-1] for name in POSE_COLUMNS]
        return (
            ticks,
            bump_counts,
            previous_door_count + door_times.searchsorted(ticks, side="right"),
            ir,
            *pose,
        )


def live_collector(
    feed: Feed,
    out: str,
    collector: Collector = Collector(),
    detector: Detector = Detector(),
) -> LiveJob:
    """Append each micro-batch's telemetry snapshots to ``snapshots``, as a full-precision table and as CSV logs."""
    pose = pose_or_origin(F.col("pose"))
    fields = {
        **_detector_fields(),
        "is_pose": is_kind("pose"),
        **{name: pose[name] for name in POSE_COLUMNS},
    }
    ticks_df = apply_tracker(
        feed,
        F.col("t_us") < seconds_to_micros(collector.run_limit_s),
        fields,
        _SnapshotTracker,
        (collector, detector),
    )
    ir = nan_to_null("ir")
    snapshots_df = ticks_df.select(
        "run_id",
        "t_us",
        "bumps",
        "doors",
        ir.alias("distance"),
        ir.alias("ir"),
        *POSE_COLUMNS,
    )
    table = AppendOnlyTable(
        feed.spark, f"{out}/snapshots", "snapshots", snapshots_df.schema.toDDL()
    )
    commit = partial(
        table.append,
        also=lambda batch_df, folder: write_run_logs(batch_df, f"{folder}/logs"),
    )
    return build_commit_job(feed, snapshots_df, out, commit, table.read)


@dataclass
class _CollisionDoorTracker(_CooldownTracker):
    """Detects doors from collisions, tracking the last known position."""

    MEMORY = f"{_CooldownTracker.MEMORY}, x double, y double"
    OUTPUT = "door_no bigint, seq bigint, t_us bigint, x double, y double"

    x: float = math.nan
    y: float = math.nan

    def advance(self, records: np.ndarray, config: Mission) -> Columns:
        collisions = records[records["is_collision"]]
        poses = records[~records["is_collision"]]
        indices, door_numbers = self.keep(collisions["t_us"], config.spacing_us)
        doors = collisions[indices]
        x, y = (
            lookup_as_of(doors["t_us"], poses["t_us"], poses[axis], getattr(self, axis))
            for axis in "xy"
        )
        if len(poses):
            self.x, self.y = poses["x"][-1], poses["y"][-1]
        return door_numbers, doors["seq"], doors["t_us"], x, y


def live_collision_doors(feed: Feed, out: str, mission: Mission = Mission()) -> LiveJob:
    """Append the doors detected from collisions to ``doors``, each with the robot's last known position."""
    fields = {
        "is_collision": is_kind("bump"),
        "x": F.col("pose.x"),
        "y": F.col("pose.y"),
    }
    doors_df = apply_tracker(
        feed,
        is_kind("bump") | has_valid_position(),
        fields,
        _CollisionDoorTracker,
        mission,
    )
    return build_append_job(
        feed,
        doors_df.withColumns({axis: nan_to_null(axis) for axis in "xy"}),
        out,
        "doors",
    )


@dataclass
class _DoorsPassedTracker(Tracker):
    """Tracks the last row on the path and the doors that the robot has not yet passed by the offset distance."""

    MEMORY = "x double, y double, doors bigint, unpassed array<array<bigint>>"
    OUTPUT = "door_seq bigint, door_t_us bigint, seq bigint, t_us bigint, travelled_mm double"

    x: float | None = None
    y: float | None = None
    doors: int | None = None
    # One entry per pending door: its seq, its t_us and its distance along the path relative to the last row.
    unpassed: list[list[int]] = field(default_factory=list)

    def advance(self, records: np.ndarray, config: int) -> Columns:
        offset_um = config
        dx = records["x"] - lag_values(records["x"], self.x)
        dy = records["y"] - lag_values(records["y"], self.y)
        steps_um = np.rint(np.sqrt(dx * dx + dy * dy) * UM_PER_MM)
        capped_steps_um = np.minimum(steps_um, offset_um).astype(np.int64)
        path_um = np.cumsum(capped_steps_um)

        path_points = np.column_stack([records["seq"], records["t_us"], path_um])
        is_door = records["doors"] > lag_values(records["doors"], self.doors)
        doors = np.concatenate(
            [
                np.array(self.unpassed, dtype=np.int64).reshape(-1, 3),
                path_points[is_door],
            ]
        )
        indices = path_um.searchsorted(doors[:, 2] + offset_um)
        is_passed = indices < len(records)
        self.unpassed = doors[~is_passed] - [0, 0, path_um[-1]]
        self.x, self.y, self.doors = (records[name][-1] for name in ("x", "y", "doors"))

        (door_seq, door_t_us, door_path_um), indices = (
            doors[is_passed].T,
            indices[is_passed],
        )
        travelled_um = (
            path_um[indices]
            - capped_steps_um[indices]
            - door_path_um
            + steps_um[indices]
        )
        return (
            door_seq,
            door_t_us,
            records["seq"][indices],
            records["t_us"][indices],
            travelled_um / UM_PER_MM,
        )


def live_doors_passed(
    feed: Feed, out: str, offset_mm: float = DOOR_PASSED_MM
) -> LiveJob:
    """Append a row to ``signals`` whenever a robot has travelled ``offset_mm`` past a door."""
    fields = {name: F.col(name) for name in ("x", "y", "doors")}
    signals_df = apply_tracker(
        feed, is_on_door_path(), fields, _DoorsPassedTracker, offset_to_um(offset_mm)
    )
    return build_append_job(feed, signals_df, out, "signals")
