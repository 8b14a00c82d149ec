"""Run jobs on small synthetic tables and compare the output with hand-calculated expected results."""

import datetime
import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest

from tests.helpers import at, bump, ir, telemetry_row, pose, run, values, write_tables
from wallwalk.operators.grid import create_literal_df
from wallwalk.plans.catalog import get_all_jobs
from wallwalk.sources.run_logs import HEADER
from wallwalk.sources.versions import get_current_folder, read_published

JOBS = get_all_jobs()
VERY_CLOSE_LABEL = "Very Close (0-500)"
RUNS = [{"run_id": 1, "robot_id": 1, "corridor_id": 1, "program": "two_leg"}]


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"
    columns: str = "*"


def edit(
    edit_id: int, cpt: str, parents: str, outcome: str, weight: float, when: float = 0
) -> dict:
    cell_key = {"robot_id": 1, "cpt": cpt, "parents": parents, "outcome": outcome}
    return {"edit_id": edit_id, "edited_at": at(when), "weight": weight, **cell_key}


def console_tables(*captures: list[str | None]) -> dict[str, list[dict]]:
    rows = (
        (run_id, *line)
        for run_id, lines in enumerate(captures, 1)
        for line in enumerate(lines, 1)
    )
    return {
        "console_lines": [dict(zip(("run_id", "line_no", "line"), row)) for row in rows]
        * 2
    }


def uploads(*contents: str) -> dict[str, list[dict]]:
    files = (
        {"file_id": i, "run_id": 1, "uploaded_at": at(0), "content": text}
        for i, text in enumerate(contents)
    )
    return {"log_files": list(files)}


def calibration_rows(*samples: tuple) -> list[dict]:
    return [dict(zip(("robot_id", "true_cm", "ir"), sample)) for sample in samples]


# One of the four rows has a new bump and a door, so P(door) is 1/4. The observed class has a smoothed
# probability of 2/5 with a door and 4/7 without; every other class has 1/5 and 1/7 respectively.
TELEMETRY_TABLES = {
    "telemetry": [
        *run(
            [
                telemetry_row(0, x=-0.1),
                telemetry_row(1, bumps=1, doors=1, x=250.0),
                telemetry_row(2, bumps=1, doors=1, x=499.0),
            ]
        ),
        *run([telemetry_row(0)], run_id=2, started_s=14 * 86_400),
    ],
    "runs": RUNS,
    "cpt_edits": [
        *map(
            edit,
            (1, 2, 3, 4),
            ["bumps"] * 4,
            ["True"] * 4,
            ("0", "1", "2", "More than 2"),
            (0.9, 0.7, 0.1, 0.5),
        ),
        edit(6, "door", f"0|{VERY_CLOSE_LABEL}", "True", 0.3),
        edit(5, "door", f"0|{VERY_CLOSE_LABEL}", "True", 1.2, when=2),
        edit(7, "door", f"1|{VERY_CLOSE_LABEL}", "True", 0.8),
        edit(8, "door", f"1|{VERY_CLOSE_LABEL}", "True", math.nan),
        edit(9, "Bumps", "True", "0", 0.5),
        edit(10, "wall", "Low|True", VERY_CLOSE_LABEL, 0.5),
    ],
}
QUIET = 0.02 / (0.02 + 12 / 49)
BUMPED = 0.04 / (0.04 + 3 / 49)
TUNED_QUIET = (9 / 220) / (9 / 220 + 12 / 49)
TUNED_BUMPED = (7 / 220) / (7 / 220 + 3 / 49)
WEEK_1 = datetime.date(2025, 3, 3)
WEEK_3 = datetime.date(2025, 3, 17)

# IR door detections at 1 s and 20 s: the jump at 6 s is on the cooldown boundary, and the next is exactly 20.
# Collision door detections at 6 s and 26.5 s: the collision at 26 s is on the door gap boundary.
_WALK_READINGS = [
    pose(0, 0.0, 0.0),
    ir(0, 0),
    ir(1, 21),
    pose(1, 30.0, 40.0),
    bump(6),
    ir(6, 42),
    ir(6.5, 62),
]
_WALK_READINGS += [
    pose(7, 60.0, 80.0),
    ir(20, 300),
    bump(26, right_on=None),
    bump(26.5),
    pose(26.5, -0.5, 250.0),
]
WALK_TABLES = {
    "readings": run(_WALK_READINGS) * 2,
    "runs": RUNS,
    "door_marks": [
        {
            "mark_id": start,
            "run_id": 1,
            "start_us": start * 10**6,
            "end_us": end * 10**6,
        }
        for start, end in [(2, 5), (20, 20), (40, 41), (27, 26)]
    ],
}

# Ticks at 10, 8.5 and 0 cm give corrections of 2.103, -1.497 and -5. The robot's fitted calibration reads 1 cm more.
STEERING_TABLES = {
    "readings": run(
        ir(t, value) for t, value in enumerate([500, 500, 700, 750, 2000, 2000, 0])
    ),
    "runs": RUNS,
    "robots": [{"robot_id": 1}, {"robot_id": 2, "cal_a": 5.0}],
    "calibration_samples": calibration_rows(
        (1, 1, 2010),
        (1, 1, 1990),
        (1, 3, 1700),
        (1, 4, -1),
        (2, 5, 1),
        (2, 5, 9),
        (3, 1, 1),
    ),
}
RECORD_TEMPLATE = "{},2,1,N/A,N/A,0.00,0.00,90.00"
STATUS_LINE = "State: On wall, Side: Left, Distance: -0.00cm, Correction: 0.31, Possible Doors Detected: 2"
TOTALS_LINES = ["Total doors detected: 1", "Final number of bumps detected: 02"]


def mission(run_id: int, *collision_times: float) -> list[dict]:
    return run([*map(bump, collision_times), ir(500, 0)], run_id)


EXAMPLES = {
    "door_prior_by_corridor": Example(
        TELEMETRY_TABLES, [(None, 1, 1, 0, 0), (1, 1, 3, 1, 1 / 3)]
    ),
    "cpts_per_robot": Example(
        TELEMETRY_TABLES,
        [
            (1, "bumps", "False", "0", 2, 2, 3 / 6),
            (1, "bumps", "True", "0", 0, 1, 1 / 5),
        ],
        "outcome = '0'",
    ),
    "corridor_belief_grid": Example(
        TELEMETRY_TABLES,
        [(1, -1, 0, 1, 1, QUIET, QUIET), (1, 1, 0, 2, 1, (QUIET + BUMPED) / 2, BUMPED)],
    ),
    "belief_reliability": Example(
        TELEMETRY_TABLES,
        [(0, 3, 0, QUIET, 0), (3, 1, 1, BUMPED, 1), (9, 0, 0, None, None)],
        "band IN (0, 3, 9)",
    ),
    "run_surprise_scores": Example(
        TELEMETRY_TABLES,
        [
            (1, 3, math.log(25 * (49 / 12) ** 2) / 3, math.log(25)),
            (2, 1, math.log(49 / 12), math.log(49 / 12)),
        ],
    ),
    "cross_validate_belief": Example(
        TELEMETRY_TABLES,
        [
            (1, "door_table", 3, 0.81 / 3, math.log(10) / 3),
            (1, "network", 3, 1 / 3, math.log(1e6) / 3),
            (1, "prior", 3, 1 / 3, math.log(1e6) / 3),
            (2, "door_table", 1, 0, 0),
            (2, "network", 1, (4 / 29) ** 2, math.log(29 / 25)),
            (2, "prior", 1, 1 / 9, math.log(3 / 2)),
        ],
    ),
    "cpt_weekly_drift": Example(
        TELEMETRY_TABLES,
        [
            (WEEK_1, 1, None, None),
            (WEEK_1, 2, None, None),
            (WEEK_3, 0, WEEK_1, 0.15),
            (WEEK_3, 1, WEEK_1, 0.1),
        ],
        "cpt = 'bumps'",
        "week_start total previous_week drift",
    ),
    "merge_cpt_edits": Example(
        TELEMETRY_TABLES,
        [(5, 1.2), (9, 0.5), (10, 0.5)],
        "edit_id > 4",
        "edit_id weight",
    ),
    "audit_tuned_cpts": Example(TELEMETRY_TABLES, [(1, 1, 42, 1, 8, False)]),
    "tuned_vs_learned_cpts": Example(
        TELEMETRY_TABLES,
        [(0.5, 0.4, 1, 0.4, 0.1), (1.2, 0, 2, 0, 1.2)],
        "cpt != 'bumps'",
        "weight fleet_p robot_total robot_p gap",
    ),
    "tuned_door_probability_asof": Example(
        TELEMETRY_TABLES,
        [(1, 1, 6, 0.3), (1, 2, None, 0.1), (1, 3, None, 0.1), (2, 1, None, 0.1)],
    ),
    "belief_from_tuned_cpts": Example(
        TELEMETRY_TABLES,
        [
            (1, 1, 0, 1, 1, TUNED_QUIET, QUIET),
            (1, 2, 1e6, 1, 1, TUNED_BUMPED, BUMPED),
            (1, 3, 2e6, 1, 1, TUNED_QUIET, QUIET),
            (2, 1, 0, None, 0, QUIET, QUIET),
        ],
    ),
    "run_summary": Example(WALK_TABLES, [(1, 12, 26.5e6, 3, 2, 2, 2)]),
    "detector_agreement": Example(WALK_TABLES, [(1, 2, 2, 1, 1, 0.5)]),
    "detector_accuracy": Example(
        WALK_TABLES,
        [("collision", 2, 1, 3, 1, 1 / 2, 1 / 3), ("ir", 2, 2, 3, 2, 1, 2 / 3)],
    ),
    "learn_detector_scores": Example(
        WALK_TABLES,
        [
            (True, "none", 1, 0, 1 / 3, 0.6),
            (True, "quick", 0, 0, 1 / 2, 0.95),
            (True, "some", 2, 1, 2 / 4, 0.85),
        ],
        "jump",
    ),
    "detector_setting_sweep": Example(
        WALK_TABLES,
        [
            (10, 0.6, 5, 4, 3, 1),
            (10, 0.85, 5, 3, 2, 1),
            (20, 0.6, 5, 3, 2, 1),
            (20, 0.85, 5, 2, 2, 1),
        ],
        "jump_threshold <= 20 AND cooldown_s = 5 AND candidates > 0",
    ),
    "door_ir_profile": Example(
        WALK_TABLES,
        [(-10, 1, 21), (0, 1, 42), (1, 1, 62)],
        "channel = 'right' AND n > 0",
        "slot n mean_ir",
    ),
    "door_positions": Example(
        WALK_TABLES, [(1, 1, 1e6, 30, 40, None), (1, 2, 20e6, 60, 80, 50)]
    ),
    "door_landmarks": Example(WALK_TABLES, [(1, 0, 0, 1, 2, 1, 45, 60)]),
    "collision_hotspots": Example(
        WALK_TABLES, [(1, 1, 0, 0, 2, 1), (1, 2, -1, 1, 1, 1)]
    ),
    "stream_collision_doors": Example(
        WALK_TABLES, [(1, 1, 5, 6e6, 30, 40), (1, 2, 11, 26.5e6, -0.5, 250)]
    ),
    "stream_corridor_activity": Example(
        {
            "readings": run(
                [
                    ir(0, 10),
                    ir(299, 30, delay=60),
                    ir(299, 99, delay=61),
                    bump(300),
                    ir(300, -1),
                ]
            )
        },
        [(None, 0, 4, 1, 20), (None, 5, 2, 1, None), (None, 55, 2, 0, 20)],
        columns="corridor_id minute(period_start) records collisions mean_right_ir",
    ),
    "control_quality_by_leg": Example(
        STEERING_TABLES, [(1, 1, "right", 3, 10 / 3, math.sqrt(74.5 / 3), 1, 1)]
    ),
    "fit_ir_calibration": Example(
        STEERING_TABLES,
        [(1, 3, True, 2150, -150, math.sqrt(200 / 3)), (2, 2, False, 2000, -150, None)],
    ),
    "recalibration_impact": Example(
        STEERING_TABLES,
        [
            (
                1,
                1,
                "right",
                1,
                True,
                2150,
                -150,
                3,
                21.5 / 3,
                1,
                (1.402 + 0.404) / 3,
                1.402,
            )
        ],
    ),
    "calibrated_distances": Example(
        {
            "readings": run([ir(0, 800, None, 1000)])
            + run([ir(0, 725, 2300, None)], run_id=2),
            "runs": RUNS,
            "robots": [{"robot_id": 1, "cal_a": 1000.0, "cal_b": -100.0}],
        },
        [(1, 1, 0, None, 2, True), (2, 1, None, -2, 8.5, False)],
    ),
    "mission_outcomes": Example(
        {
            "readings": [
                *mission(1, 0, 21, 42, 50, 71, 92),
                *mission(2, 0, 21, 42, 50, 71, 93),
                *mission(3, 0, 21, 42, 49, 56, 63),
                *mission(4, 0, 21, 42),
            ],
            "runs": [
                {"run_id": run_id, "program": "two_leg"} for run_id in range(1, 6)
            ],
        },
        [(None, 4, 2, 1, 1, 3, 100.5)],
    ),
    "resample_telemetry": Example(
        {
            "telemetry": run(
                [
                    telemetry_row(0.2, bumps=3),
                    telemetry_row(1, bumps=4),
                    telemetry_row(1, bumps=None),
                    telemetry_row(1.4),
                ]
            )
        },
        [(0, None, None, None), (0.5e6, 1, 0.3e6, 3), (1e6, 3, 0, None)],
        columns="t_us source_seq age_us bumps",
    ),
    "run_odometry": Example(
        {
            "telemetry": run(
                [
                    telemetry_row(0, heading=359.0),
                    telemetry_row(1, heading=0.0),
                    telemetry_row(2, x=3.0, y=4.0),
                    telemetry_row(4),
                ]
            )
        },
        [(1, 3, 10, 0, 91, 2.5)],
    ),
    "log_health_report": Example(
        {
            "telemetry": run(
                telemetry_row(t, bumps=n)
                for t, n in [(0, 5), (0, 7), (1, None), (3, 1), (10, 2)]
            )
            * 2
        },
        [(1, 1.5e6, 7e6, 1, 0, 3, 0)],
    ),
    "stream_run_status": Example(
        {
            "telemetry": run(
                [
                    telemetry_row(0, bumps=9, doors=2, delay=999),
                    telemetry_row(1, bumps=1, doors=None, distance=math.nan),
                ]
            )
        },
        [(2, 1e6, 1, 2, 100)],
        columns="last_seq last_t_us bumps doors distance",
    ),
    "delivery_report": Example(
        {
            "readings": run(
                [
                    bump(0, delay=61),
                    bump(1, delay=60),
                    bump(2, delay=58, seq=5),
                    bump(60, seq=6),
                ]
            )
            * 2
        },
        [(1, 4, 4, 2, 2, 1, 61e6)],
    ),
    "stuck_channel_stretches": Example(
        {
            "readings": run(
                ir(t, right=min(t, 2), front=None if t == 9 else -1, left=t)
                for t in range(21)
            )
        },
        [(1, 1, 1, 0, 20e6, 0, 21), (1, 2, 1, 0, 20e6, -1, 20)],
    ),
    "console_status_records": Example(
        console_tables(
            [None, f" {STATUS_LINE}\r", STATUS_LINE.lower(), f"{STATUS_LINE}."]
        ),
        [(1, 2, "On wall", "left", 0, 0.31, 2)],
    ),
    "console_totals_check": Example(
        console_tables(
            [*TOTALS_LINES, RECORD_TEMPLATE.format("1.00")],
            TOTALS_LINES,
            [RECORD_TEMPLATE.format("1.00"), TOTALS_LINES[0]],
        ),
        [
            (1, 1, 2, 1, 2, "match"),
            (2, 1, 2, None, None, "no_records"),
            (3, 1, None, 1, 2, "no_totals"),
        ],
    ),
    "console_event_records": Example(
        console_tables(
            [
                "ahead: -0.00",
                RECORD_TEMPLATE.format("0.50"),
                "doorway 007 noted",
                "Doorway 8 noted",
                RECORD_TEMPLATE.format("0.25"),
            ],
            ["right bumper hit, 3 so far", "\tthat may be doorway 1", "ahead: 1.5"],
        ),
        [
            (1, 1, "front", None, 0, None, 0.5e6),
            (1, 3, "door", 7, None, 0.5e6, 0.25e6),
            (2, 1, "bump", 3, None, None, None),
            (2, 2, "possible_door", 1, None, None, None),
        ],
    ),
    "ingest_annotated_logs": Example(
        uploads(
            f"{HEADER},Surface,Speed\n1,0,0,1,1,0,0,90, Béton ,99.9\n\n2,0,0,1,1,0,0,90, ",
            f"{HEADER}\n3",
        ),
        [(0, 1, 1e6, "Béton", 99), (0, 2, 2e6, None, None)],
        columns="file_id seq t_us surface speed",
    ),
    "stream_log_uploads": Example(
        uploads(f"{HEADER}\n1\n2", f"{HEADER}\n3", ""),
        [
            (0, "by_position", "superseded", 0),
            (1, "by_position", "current", 1),
            (2, "unreadable", "refused", 0),
        ],
        columns="file_id verdict state stored_rows",
    ),
    "consolidate_fleet_telemetry": Example(
        uploads(f"{HEADER}\n1\n2", HEADER)
        | console_tables(
            [RECORD_TEMPLATE.format("9.00"), "", RECORD_TEMPLATE.format("1.00")],
            [RECORD_TEMPLATE.format("1.00")],
        )
        | {
            "telemetry": run([telemetry_row(7)], 2) * 2,
            "readings": run([bump(0.5)]) + run([bump(0.5)], 3),
            "runs": RUNS,
        },
        [
            (1, 1, "console_lines", 1, 9e6, 2),
            (1, 2, "console_lines", 1, 1e6, 2),
            (2, 1, "telemetry", None, 7e6, 0),
            (3, 1, "readings", None, 0, 0),
            (3, 2, "readings", None, 0.5e6, 1),
        ],
        columns="run_id row_no source robot_id t_us bumps",
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since a job on a few rows uses only one core."""

    def run_example(name: str, folder: Path) -> list[tuple]:
        tables, _, where, columns = EXAMPLES[name]
        rows = (
            JOBS[name](spark, write_tables(folder, tables))
            .filter(where)
            .selectExpr(*columns.split())
            .collect()
        )
        return sorted(
            map(tuple, rows),
            key=lambda row: [(value is not None, value) for value in row],
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(results, name):
    assert results[name].result() == [
        pytest.approx(row, abs=1e-9) for row in EXAMPLES[name].expected
    ]


def test_manually_edited_cpt_exports_apply_to_all_runs(spark, tmp_path, out):
    data_dir = write_tables(tmp_path, TELEMETRY_TABLES)
    edited_dir = tmp_path / "adjusted"
    JOBS["learn_cpts_frequency_smoothed"](spark, data_dir, out)
    edited_dir.mkdir()
    for part_file in Path(get_current_folder(spark, out)).glob("cpt_*/*.csv"):
        text = (
            part_file.read_text()
            .replace("\nTrue,0.2,0.4,", "\nTRUE,0,1.6,")
            .replace("High,True,0.25", "High,True,-1")
        )
        (edited_dir / f"{part_file.parent.name}.csv").write_text(text)

    beliefs_df = JOBS["belief_from_tuned_cpts"](
        spark, data_dir, out, tables=str(edited_dir)
    )
    joint_door = 1 / 4 * 0.8 * 0.4
    joint_no_door = 3 / 4 * 0.2 * 0.57 / 0.99
    expected = [
        (4, 0),
        (4, pytest.approx(joint_door / (joint_door + joint_no_door))),
        (4, 0),
        (4, 0),
    ]
    assert values(beliefs_df, "tuned_cells", "belief", by=["run_id", "seq"]) == expected
    rejected_df = spark.read.csv(
        f"{get_current_folder(spark, out)}/unusable_rows", header=True
    )
    assert rejected_df.collect() == [(None, "wall", "High|True", "negative_weight")]


def test_control_replay_uses_supplied_calibrations(spark, tmp_path, out):
    data_dir = write_tables(tmp_path, STEERING_TABLES)
    calibrations_path = str(tmp_path / "given")
    create_literal_df(
        spark, [(1, 1000, -100)], "robot_id int, cal_a int, cal_b int"
    ).write.parquet(calibrations_path)
    assert (
        JOBS["recalibration_impact"](spark, data_dir, out, calibrations_path)
        .first()
        .recalibrated
    )
    assert values(read_published(spark, out, "trace"), "distance_cm", by="tick_no") == [
        5,
        2.75,
        -10,
    ]
