"""Tests for leg segmentation, inactive intervals, and the proportional and PID controllers."""

import itertools
import random

import numpy as np
import pytest

from tests.helpers import bump, ir, button_press, run, table, values
from wallwalk.operators.activity import find_inactive_intervals
from wallwalk.operators.control import (
    audit_proportional,
    find_control_ticks,
    trace_control,
)
from wallwalk.operators.legs import segment_legs
from wallwalk.operators.slices import SLICE_SECONDS_KEY
from wallwalk.session import overridden
from wallwalk.settings import Mission, PidControl


@pytest.fixture
def readings(spark):
    return lambda *rows: table(spark, "readings", run(rows))


@pytest.mark.parametrize(
    ("collisions", "last", "expected"),
    [
        (
            [0, 25, 50, 55, 70, 95, 120],
            130,
            [(0, 63e6, 3, "completed"), (63e6, 128e6, 3, "completed")],
        ),
        ([0, 25, 50, 57, 64, 71], 130, [(0, None, 4, "overrun")]),
        ([0, 25, 50], 57.999999, [(0, None, 3, "open")]),
        ([0, 25, 50, 58], 58, [(0, 58e6, 3, "completed"), (58e6, None, 1, "open")]),
        ([], 5, [(0, None, 0, "open")]),
    ],
)
def test_leg_boundaries_and_status(readings, collisions, last, expected):
    legs_df = segment_legs(readings(*map(bump, collisions), ir(last, 0)))
    assert (
        values(legs_df, "start_us", "end_us", "doors", "status", by="leg") == expected
    )


def reference_legs(
    collision_times: list[int], run_end: int, mission: Mission
) -> list[tuple]:
    legs = []
    for _ in range(2):
        door_times, leg_end = [], None
        for count, (time, next_time) in enumerate(
            zip(collision_times, [*collision_times[1:], run_end]), start=1
        ):
            if not door_times or time - door_times[-1] > mission.door_gap_s:
                door_times.append(time)
            if (
                len(door_times) == mission.doors_per_leg
                and next_time - time >= mission.quiet_s
            ):
                leg_end = time + mission.quiet_s
                collision_times = collision_times[count:]
                break
        if leg_end is None:
            return [*legs, (None, len(door_times), len(collision_times))]
        legs.append((leg_end * 1e6, len(door_times), count))
    return legs


@pytest.mark.parametrize("slice_s", [3, 45])
@pytest.mark.parametrize(
    "mission",
    [
        Mission(),
        Mission(1, door_gap_s=4, quiet_s=9),
        Mission(5, door_gap_s=10, quiet_s=3),
    ],
)
def test_segment_legs_matches_reference_implementation(spark, slice_s, mission):
    rng, rows, expected = random.Random(3), [], []
    for run_id in range(80):
        gaps = rng.choice([[0, 1, 3, 7], [1, 7, 8, 9], [0, 4, 8, 20, 21]])
        *collision_times, run_end = itertools.accumulate(
            rng.choices(gaps, k=rng.randint(1, 50))
        )
        rows += run([*map(bump, collision_times), ir(run_end, 0)], run_id)
        expected += reference_legs(collision_times, run_end, mission)
    with overridden(spark, {SLICE_SECONDS_KEY: slice_s}):
        legs_df = segment_legs(table(spark, "readings", rows + rows[::5]), mission)
    assert (
        values(legs_df, "end_us", "doors", "collisions", by=["run_id", "leg"])
        == expected
    )


def test_proportional_control_drives_straight_until_first_distance_reading(readings):
    audit_df = audit_proportional(
        readings(ir(0, None), ir(1, 50), ir(2, 0), ir(3, 200), ir(30, None))
    )
    expected = [
        (100, 100, False),
        (100, 100, False),
        (140, 60, False),
        (50, 150, True),
        (50, 150, True),
    ]
    assert values(audit_df, "left_speed", "right_speed", "saturated") == expected


def test_control_ticks_pair_active_readings_and_drop_unpaired_last_reading(readings):
    pause_rows = [button_press(1), ir(2, 99), button_press(3)]
    recovery_rows = [bump(5), ir(5.5, 99)]
    readings_df = readings(
        ir(0, 10),
        *pause_rows,
        ir(4, 20),
        *recovery_rows,
        ir(6, 30),
        ir(9, 50),
        ir(10, 70)
    )
    assert values(
        find_control_ticks(readings_df, segment_legs(readings_df)),
        "tick_no",
        "t_us",
        "ir",
    ) == [(1, 4e6, 15), (2, 9e6, 40)]


def test_adjacent_pause_and_recovery_intervals_are_merged(readings):
    intervals_df = find_inactive_intervals(
        readings(
            button_press(1),
            button_press(3),
            bump(3),
            button_press(9),
            button_press(9),
            button_press(20),
            ir(25, 0),
        )
    )
    expected = [(1e6, 4e6, 1, 1), (20e6, 25e6, 1, 0)]
    assert (
        values(
            intervals_df, "start_us", "end_us", "pauses", "collisions", by="start_us"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("control", "expected"),
    [
        (PidControl(), [(2.103, 7.103, 2.897), (-1.497, 3.503, 6.497), (-5, 1, 10)]),
        (
            PidControl(target_cm=8, kp=0.5, ki=0, kd=0),
            [(1, 6, 4), (0.25, 5.25, 4.75), (-4, 1, 9)],
        ),
    ],
)
def test_pid_trace_for_distances_of_ten_eight_and_a_half_and_zero(
    readings, control, expected
):
    readings_df = readings(
        *(
            ir(5 * step, value)
            for step, value in enumerate([500, 500, 725, 725, 2000, 2000])
        )
    )
    trace_df = trace_control(readings_df, segment_legs(readings_df), control=control)
    np.testing.assert_allclose(
        values(trace_df, "correction", "left_speed", "right_speed", by="tick_no"),
        expected,
    )


def test_trace_door_count_matches_legs_with_negative_timestamps(readings):
    readings_df = readings(
        bump(-5), ir(-4, 0), ir(0, 0), ir(1, 0), bump(16), ir(17, 0), ir(18, 0)
    )
    legs_df = segment_legs(readings_df)
    assert values(legs_df, "doors", by="leg") == [2]
    assert values(trace_control(readings_df, legs_df), "doors", by="tick_no") == [1, 2]
