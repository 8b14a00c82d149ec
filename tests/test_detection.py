"""Example-based tests for the door detectors and the telemetry collector."""

import pytest

from tests.helpers import (
    bump,
    ir,
    telemetry_row,
    pose,
    run,
    collect_seconds,
    table,
    values,
)
from wallwalk.operators.cleaning import limit_run_duration
from wallwalk.operators.detection import (
    find_bursts,
    find_ir_doors,
    assign_collisions_to_doors,
    score_doors,
)
from wallwalk.operators.odometry import find_doors_passed, interpolate_positions
from wallwalk.operators.signals import align_poses, sample_front
from wallwalk.operators.snapshots import build_telemetry_snapshots
from wallwalk.settings import Detector


@pytest.fixture
def readings(spark):
    return lambda *rows: table(spark, "readings", run(rows))


def test_jump_requires_increase_above_threshold(readings):
    scores_df = score_doors(
        readings(ir(0, 100), ir(1, 120), ir(2, None), ir(3, 141), ir(4, 50))
    )
    assert values(scores_df, "jump", "score") == [
        (False, 0.1),
        (False, 0.1),
        (True, 0.6),
        (False, 0.1),
    ]


def test_bumps_increase_score_without_time_decay(readings):
    rows = [
        ir(0, 0),
        bump(0.5, right_on=False),
        ir(0.7, 30),
        bump(1),
        ir(2, 60),
        bump(2.5),
        ir(3, 90),
        bump(4.5),
    ]
    scores_df = score_doors(readings(*rows, ir(5, 120), bump(6), ir(500, 150)))
    assert values(scores_df, "score") == [0.1, 0.6, 0.85, 0.95, 0.85, 0.95]


def test_rejected_candidates_do_not_extend_cooldown(readings):
    jumps = [ir(t, 100 * step) for step, t in enumerate([0, 0, 3, 5, 6, 10, 11.5])]
    assert collect_seconds(find_ir_doors(readings(*jumps))) == [0, 6, 11.5]


def test_detector_uses_custom_config(readings):
    readings_df = readings(
        ir(0, 0), ir(1, 10), bump(2), ir(3, 20), ir(4, 30), ir(4.5, 40), ir(9, 45)
    )
    assert collect_seconds(
        find_ir_doors(
            readings_df, Detector(jump_threshold=5, min_score=0.85, cooldown_s=1)
        )
    ) == [3, 4.5]


def test_collisions_within_gap_are_assigned_to_same_door(readings):
    collisions_df = assign_collisions_to_doors(
        readings(*map(bump, [0, 15, 20, 21, 41, 42]))
    )
    assert values(collisions_df, "door_no") == [1, 1, 1, 2, 2, 3]


def test_gap_equal_to_inactivity_timeout_starts_new_burst(readings):
    bursts_df = find_bursts(readings(*map(bump, [0, 5, 13, 30])))
    assert values(bursts_df, "collisions", "closes_us", by="first_us") == [
        (2, 13e6),
        (1, 21e6),
        (1, 38e6),
    ]


def test_first_front_sampling_interval_begins_at_run_start(readings):
    samples_df = sample_front(
        readings(*(ir(t, 0) for t in [1, 4.9, 5, 9, 10.5, 15.4, 15.5]))
    )
    assert collect_seconds(samples_df) == [5, 10.5, 15.5]


def test_aligns_pose_with_same_timestamp_and_later_seq(readings):
    aligned_df = align_poses(
        readings(ir(0, 0), ir(1, 0), pose(1, 5.0, 6.0), pose(3, 7.0, None), ir(40, 0))
    )
    assert values(aligned_df, "pose_seq", "age_us", "x") == [
        (None, None, None),
        (3, 0, 5),
        (4, 37e6, 0),
    ]


def test_snapshots_forward_fill_ticks_without_updates(readings):
    readings_df = readings(ir(0.2, 7), pose(0.5, 1.0, 2.0), bump(1), ir(1.5, 90))
    snapshots_df = build_telemetry_snapshots(readings_df, find_ir_doors(readings_df))
    expected = [(None, 0, 0, 0), (7, 0, 0, 1), (7, 1, 0, 1), (90, 1, 1, 1)]
    assert (
        values(snapshots_df, "distance", "bumps", "doors", "x", by="t_us") == expected
    )


def test_run_duration_limit_is_exclusive(readings):
    assert collect_seconds(
        limit_run_duration(readings(ir(59.99, 0), ir(60, 0)), 60)
    ) == [59.99]


def test_door_is_passed_at_exact_offset_or_any_greater_distance(spark):
    path = [(0, 0), (50, 1), (149, 1), (150, 1), (300, 2), (1e150, 2)]
    telemetry_df = table(
        spark,
        "telemetry",
        run(
            telemetry_row(t, y=float(y), doors=doors)
            for t, (y, doors) in enumerate(path)
        ),
    )
    passed_doors = values(
        find_doors_passed(telemetry_df), "door_seq", "seq", "travelled_mm"
    )
    assert passed_doors == [(2, 4, 100), (5, 6, pytest.approx(1e150))]


def test_positions_are_interpolated_only_between_two_poses(readings):
    readings_df = readings(
        bump(0), pose(1, 0.0, 0.0), bump(11), pose(41, 40.0, 80.0), bump(42)
    )
    positions_df = interpolate_positions(
        readings_df.filter("kind = 'bump'").select("run_id", "seq", "t_us"), readings_df
    )
    assert values(positions_df, "x", "y") == [(None, None), (10, 20), (None, None)]
