"""Generate a small synthetic fleet dataset covering the edge cases that the table schemas allow.

Timestamps fall on a coarse grid, so ties and gaps exactly equal to a threshold are common. All text, including the
malformed logs, is synthetic.
"""

import math
import random

from tests.helpers import at, run
from wallwalk.models.cpts import NETWORK, list_declared_cells
from wallwalk.sources.logs import ANNOTATED_COLUMNS, COLLECTOR_COLUMNS, LEARNER_COLUMNS

SECONDS_PER_DAY = 86_400
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def generate_edge_case_fleet(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    run_ids = [-7, 0, *range(1, 24), 2**60 + 1]
    tables = {
        "robots": [_generate_robot(rng, robot_id) for robot_id in range(1, 8)],
        "runs": [_generate_run(rng, run_id) for run_id in run_ids if run_id % 11 != 3],
        "readings": _with_duplicates(
            rng, [row for run_id in run_ids for row in _generate_readings(rng, run_id)]
        ),
        "telemetry": _with_duplicates(
            rng, [row for run_id in run_ids for row in _generate_telemetry(rng, run_id)]
        ),
        "log_files": [_generate_log_file(rng, file_id) for file_id in range(70)],
        "console_lines": _with_duplicates(
            rng,
            [row for run_id in run_ids for row in _generate_console_lines(rng, run_id)],
        ),
        "cpt_edits": _with_duplicates(rng, _generate_edits(rng)),
        "calibration_samples": [
            _generate_sample(rng, sample_id) for sample_id in range(80)
        ],
        "door_marks": [
            _generate_door_mark(rng, mark_id, [*run_ids[:18], 999])
            for mark_id in range(90)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_edge_case(
    rng: random.Random, value: object, edge_cases: list, probability: float = 0.08
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else value


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _generate_robot(rng: random.Random, robot_id: int) -> dict:
    calibration = {
        "cal_a": _maybe_edge_case(rng, 1900.0, NON_FINITE_VALUES, 0.2),
        "cal_b": _maybe_edge_case(rng, -140.0, [0.0, None], 0.3),
    }
    return {"robot_id": robot_id, **calibration}


def _generate_run(rng: random.Random, run_id: int) -> dict:
    return {
        "run_id": run_id,
        "robot_id": _maybe_edge_case(rng, rng.randint(1, 5), [None, 99], 0.2),
        "corridor_id": _maybe_edge_case(rng, rng.randint(1, 2), [None], 0.25),
        "program": rng.choice(["two_leg", "two_leg", "two_leg", "Two_Leg", None]),
        "started_at": at(0),
        "surface": rng.choice(["Tile", " tile", "BÉTON ", "béton", "", "  ", None]),
        "speed": rng.choice([50, 100, 0, None]),
    }


def _add_event_metadata(
    rng: random.Random, run_id: int, rows: list[dict], gaps: list[float]
) -> list[dict]:
    """Add event times (some before the run starts) and out-of-order sequence numbers and arrival times."""
    t = rng.choice([0, 0, 0.3, -2.5, 59, 61])
    seq_numbers = sorted(
        rng.sample(range(1, 2 * len(rows) + 1), len(rows)),
        key=lambda seq: seq + rng.gauss(0, 2),
    )
    for row, seq in zip(rows, seq_numbers):
        delay = _maybe_edge_case(
            rng,
            rng.choice([0, 0.5, 2]),
            [-400, 30, 60, 60.000001, 35 * SECONDS_PER_DAY],
            0.15,
        )
        row |= {"t": t, "seq": seq, "delay": delay}
        t += _maybe_edge_case(rng, rng.choice(gaps), [0.01, 5, 8, 20, 130], 0.02)
    return run(
        rows,
        run_id,
        started_s=rng.choice(
            [0, 100, 250, 6 * SECONDS_PER_DAY + 57_500, 28 * SECONDS_PER_DAY + 57_500]
        ),
    )


def _generate_readings(rng: random.Random, run_id: int) -> list[dict]:
    rows, sensors, x, y = [], [700] * 7, 0.0, 0.0
    bump_weight = rng.choice([1, 2, 3, 15])
    repeat_probability = rng.choice([0.2, 0.98])
    for _ in range(rng.choice([1, 3, 150, 500, 900])):
        row = {
            "kind": rng.choices(
                ["ir", "pose", "bump", "button", "battery", "IR"],
                [60, 20, bump_weight, 1, 1, 1],
            )[0]
        }
        sensors = [
            (
                v
                if rng.random() < repeat_probability
                else rng.choice([-1, 0, 705, 725, 745, 746, 1500, 4095])
            )
            for v in sensors
        ]
        x, y = x + rng.choice([-25, 0, 12.5, 12.5]), y + rng.choice([0, 12.5])
        sensor_values = [
            _maybe_edge_case(rng, value, [None], 0.03) for value in sensors
        ]
        pose = {
            name: _maybe_edge_case(rng, value, NON_FINITE_VALUES, 0.03)
            for name, value in (("x", x), ("y", y), ("heading", 90.0))
        }
        row |= {
            "sensors": _maybe_edge_case(
                rng, sensor_values, [None, [], sensor_values[:1], sensor_values[:3]]
            ),
            "pose": _maybe_edge_case(rng, pose, [None]),
        }
        rows.append(
            row
            | {
                side: rng.choice([True, True, False, None])
                for side in ("left_on", "right_on")
            }
        )
    return _add_event_metadata(rng, run_id, rows, [0, 0.25, 0.25, 0.5, 1])


def _generate_telemetry(rng: random.Random, run_id: int) -> list[dict]:
    rows, bumps, doors, x, y = [], 0, 0, 0.0, 0.0
    boundary_values = [
        -1.0,
        -0.0,
        0.0,
        20.004,
        499.99,
        500.0,
        1500.0,
        1500.01,
        3000.0,
        3000.01,
    ]
    for _ in range(rng.choice([1, 2, 40, 300])):
        bumps = _maybe_edge_case(rng, bumps + rng.choice([0, 0, 0, 1, 2, 5]), [0])
        doors = _maybe_edge_case(rng, doors + rng.choice([0, 0, 0, 1, 2]), [0])
        step = rng.choice([0, 0, 0.1, 10, 10, -10, 300])
        x, y = x + 3 * step, y + 4 * step
        pose = {
            "x": x,
            "y": y,
            "heading": rng.choice([0.0, 1.0, 180.0, 359.0, 725.0, -10.0]),
        }
        double_fields = {
            "distance": rng.choice(boundary_values),
            "ir": rng.choice(boundary_values),
        }
        double_fields |= _maybe_edge_case(rng, pose, [dict.fromkeys(pose, 0.0)])
        row = {
            name: _maybe_edge_case(rng, value, NON_FINITE_VALUES, 0.05)
            for name, value in double_fields.items()
        }
        rows.append(
            row
            | {
                "bumps": _maybe_edge_case(rng, bumps, [None]),
                "doors": _maybe_edge_case(rng, doors, [None]),
            }
        )
    return _add_event_metadata(rng, run_id, rows, [0, 0.5, 0.5, 0.74, 3])


def _generate_log_file(rng: random.Random, file_id: int) -> dict:
    shuffled_columns = rng.sample([*LEARNER_COLUMNS, "Time", "Notes"], 10)
    uppercase_columns = [name.upper() for name in LEARNER_COLUMNS]
    header = rng.choice(
        [
            LEARNER_COLUMNS,
            COLLECTOR_COLUMNS,
            ANNOTATED_COLUMNS,
            shuffled_columns,
            uppercase_columns,
            LEARNER_COLUMNS[:7],
            [" "],
        ]
    )
    malformed_values = [
        "N/A",
        "NaN",
        "",
        " ",
        "1e3",
        "+1",
        ".5",
        "5.",
        "1.2.3",
        "\t1",
        "1\r",
        "٣",
        '"1"',
        "1" * 13,
        " Béton ",
    ]
    numeric_values = [
        "0",
        "1",
        "2",
        " 7 ",
        "-0.9",
        "-3.5",
        "600.25",
        "3100",
        "0.1234567",
        "999999999999.9999999",
    ]
    lines = [",".join(header)]
    for _ in range(rng.choice([0, 1, 25])):
        n_fields = _maybe_edge_case(
            rng, len(header), [1, 4, 4, 4, 4, len(header) + 1], 0.06
        )
        line = ",".join(
            _maybe_edge_case(rng, rng.choice(numeric_values), malformed_values)
            for _ in range(n_fields)
        )
        lines += _maybe_edge_case(rng, [line], [[line, line], ["", line], [lines[0]]])
    content = rng.choice(["", "", "\n", "\N{BYTE ORDER MARK}"]) + rng.choice(
        ["\n", "\r\n"]
    ).join(lines)
    return {
        "file_id": file_id,
        "run_id": rng.randint(1, 25),
        "file_name": "log.csv",
        "uploaded_at": at(rng.randint(0, 5) * SECONDS_PER_DAY),
        "content": _maybe_edge_case(
            rng, content + rng.choice(["", "\n", "\r", "\r\r\n"]), [None, "", "\r\n"]
        ),
    }


def _generate_console_lines(rng: random.Random, run_id: int) -> list[dict]:
    rows = []
    for line_no in range(1, rng.choice([2, 6, 40])):
        count = rng.randint(0, 1)
        line = rng.choice(
            [
                f"{line_no}.25,{count},1,N/A,-1.00,-0.00,388.40,91.30",
                f"-0.50,1,{count},17.00,N/A,0.00,1.00,90.00",
                f"Total doors detected: {count}",
                f"Final number of bumps detected: 0{count}",
                "State: Wall Following, Side: Left, Distance: -0.00cm, Correction: -4.31, Possible Doors Detected: 2",
                "State:  , Side: Right, Distance: 8.12cm, Correction: 0.31, Possible Doors Detected: 0",
                "Tür offen, weiter",
            ]
        )
        malformed_lines = [
            None,
            "",
            line[:-1],
            line.lower(),
            line + line,
            f" \t{line}\r",
            f"{line}\n",
            f"\x1b[0m{line}",
        ]
        rows.append(
            {
                "run_id": run_id,
                "line_no": line_no,
                "line": _maybe_edge_case(rng, line, malformed_lines, 0.3),
            }
        )
    return rows


def _generate_edits(rng: random.Random) -> list[dict]:
    cells = list_declared_cells(NETWORK)
    fixed_edits = [(1, cell, 0.25, -SECONDS_PER_DAY) for cell in cells[1:]] + [
        (9, cells[1], None, 0)
    ]
    invalid_cells = [
        ("Bumps", "True", "0"),
        ("wall", "low|True", "x"),
        ("door", "0|Far (>3000)", "False"),
    ]
    weights = [0.0, 0.0, 0.25, 0.26, 0.5, 1.0, 1.2, -0.05, *NON_FINITE_VALUES[:3]]
    random_edits = [
        (
            rng.randint(2, 6),
            _maybe_edge_case(rng, rng.choice(cells), invalid_cells),
            rng.choice(weights),
            rng.choice([0, 100, 130, 7 * SECONDS_PER_DAY]),
        )
        for _ in range(500)
    ]
    return [
        {
            "edit_id": edit_id,
            "robot_id": robot_id,
            "edited_at": at(edited_s),
            "weight": weight,
        }
        | dict(zip(("cpt", "parents", "outcome"), cell))
        for edit_id, (robot_id, cell, weight, edited_s) in enumerate(
            fixed_edits + random_edits
        )
    ]


def _generate_sample(rng: random.Random, sample_id: int) -> dict:
    robot_id = rng.choice([1, 1, 1, 2, 3, 4, 99])
    true_cm = 5.0 if robot_id == 4 else float(rng.randint(2, 11))
    reading = _maybe_edge_case(
        rng,
        2000 - 150 * true_cm + rng.gauss(0, 20),
        [-1.0, 4000.0, *NON_FINITE_VALUES],
        0.2,
    )
    measurements = {
        "true_cm": _maybe_edge_case(rng, true_cm, NON_FINITE_VALUES),
        "ir": reading,
    }
    return {
        "sample_id": sample_id,
        "robot_id": robot_id,
        "measured_at": at(0),
        **measurements,
    }


def _generate_door_mark(rng: random.Random, mark_id: int, run_ids: list[int]) -> dict:
    start_us = rng.randint(0, 400) * 250_000
    end_us = start_us + rng.choice([-1, 0, 2, 3, 3, 200]) * 1_000_000
    bounds = {
        "start_us": _maybe_edge_case(rng, start_us, [None]),
        "end_us": _maybe_edge_case(rng, end_us, [None]),
    }
    return {"mark_id": mark_id, "run_id": rng.choice(run_ids), **bounds}
