"""Tests for conditional probability tables (CPTs), hand-computed from a 20-row log, and the jobs that write them."""

import csv
import math
from pathlib import Path

import pytest

from tests.helpers import (
    assert_same_rows,
    telemetry_row,
    run,
    table,
    values,
    write_tables,
)
from wallwalk.functions.classes import WALL, CategoricalVariable
from wallwalk.models import cpts
from wallwalk.models.inference import with_belief, with_wall_distribution
from wallwalk.operators.cleaning import count_exclusions
from wallwalk.operators.features import extract_features
from wallwalk.operators.grid import create_literal_df
from wallwalk.plans import learning
from wallwalk.session import materialize
from wallwalk.sources.model_files import load_model, write_cpt_tables
from wallwalk.sources.versions import get_current_folder, read_published

# Each tuple is (door increment, bump increment, sensor reading, row count).
ROW_PATTERNS = [
    (0, 0, 3800, 1),
    (0, 0, 900, 8),
    (0, 0, 5, 7),
    (0, 6, 5, 1),
    (1, 0, 5, 1),
    (1, 1, 5, 1),
    (1, 1, 900, 1),
]


def sample_log() -> list[dict]:
    rows, doors, bumps = [], 0, 0
    for new_doors, new_bumps, reading, count in ROW_PATTERNS:
        for _ in range(count):
            doors = doors + new_doors
            bumps = bumps + new_bumps
            rows.append(
                telemetry_row(
                    len(rows), doors=doors, bumps=bumps, distance=reading, ir=reading
                )
            )
    return run(rows)


@pytest.fixture(scope="module")
def model(spark):
    return materialize(
        cpts.fit_network(extract_features(table(spark, "telemetry", sample_log())))
    )


def read_csv_rows(folder: str) -> list[list[str]]:
    (file,) = Path(folder).glob("*.csv")
    return list(csv.reader(file.read_text().splitlines()))


def test_cpt_csv_files_match_hand_computed_values(model, out):
    write_cpt_tables(model, out)
    assert read_csv_rows(f"{out}/cpt_bumps_given_door_detected") == [
        ["Door Detected", "0", "1", "2", "More than 2"],
        ["False", "0.81", "0.05", "0.05", "0.1"],
        ["True", "0.29", "0.43", "0.14", "0.14"],
    ]
    assert read_csv_rows(f"{out}/cpt_wall_distance_given_ir_and_door") == [
        ["IR Value Category", "Door Detected", *WALL.values],
        ["Low", "False", "0.75", "0.08", "0.08", "0.08"],
        ["Low", "True", "0.5", "0.17", "0.17", "0.17"],
        ["Medium", "False", "0.08", "0.75", "0.08", "0.08"],
        ["Medium", "True", "0.2", "0.4", "0.2", "0.2"],
        ["High", "False", "0.2", "0.2", "0.2", "0.4"],
        ["High", "True", "0.25", "0.25", "0.25", "0.25"],
    ]
    header, *rows = read_csv_rows(f"{out}/cpt_door_detection")
    assert header == [
        "Bumps Category",
        "Wall Distance Category",
        "Probability of Door Detection",
    ]
    assert [row[:2] for row in rows[3:5]] == [
        ["0", "Far (>3000)"],
        ["1", "Very Close (0-500)"],
    ]
    assert [float(row[2]) for row in rows] == [
        0.12,
        0,
        0.1,
        0,
        1,
        1,
        *[0.1] * 6,
        0,
        0.1,
        0.1,
        0.1,
    ]


def test_belief_uses_only_available_evidence(spark, model):
    cases = [
        (1, "1", "Low", WALL.values[0]),
        (2, None, None, WALL.values[0]),
        (3, "1", "Low", None),
    ]
    evidence_df = create_literal_df(
        spark, cases, "seq int, bump_cat string, ir_cat string, wall_cat string"
    )
    assert values(with_belief(evidence_df, model), "belief") == pytest.approx(
        [18 / 35, 0.15, 27 / 44]
    )


def test_wall_distribution_marginalizes_over_null_door_flag(spark, model):
    evidence_df = create_literal_df(
        spark,
        [(1, "Low", None), (2, "Low", True)],
        "seq int, ir_cat string, door boolean",
    )
    assert values(
        with_wall_distribution(evidence_df, model), "p_very_close"
    ) == pytest.approx([0.7125, 0.5])


def test_frequency_smoothing_keeps_bump_cpt_near_uniform(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        {"telemetry": [*sample_log(), *run([telemetry_row(0, ir=-1.0)], run_id=2)]},
    )
    learning.learn_cpts_frequency_smoothed(spark, data_dir, out)
    assert read_csv_rows(
        f"{get_current_folder(spark, out)}/cpt_bumps_given_door_detected"
    )[1:] == [
        ["False", "0.39", "0.2", "0.2", "0.21"],
        ["True", "0.27", "0.33", "0.2", "0.2"],
    ]
    assert sorted(read_published(spark, out, "exclusions").collect()) == [
        (1, 20, 0, 0, 20),
        (2, 1, 1, 0, 0),
    ]


def test_counter_deltas_are_computed_after_cleaning_and_ignore_decreases(spark):
    samples = [(2, 1.0), (2, 1.0), (3, -1.0), (5, 1.0), (1, 1.0), (2, 1.0)]
    rows = run(
        telemetry_row(4 * step, bumps=count, doors=count, ir=reading)
        for step, (count, reading) in enumerate(samples)
    )
    features_df = extract_features(table(spark, "telemetry", rows))
    assert values(features_df, "door", "bump_inc") == [
        (False, 0),
        (False, 0),
        (True, 3),
        (False, 0),
        (True, 1),
    ]


def test_row_failing_both_checks_counts_only_as_invalid(spark):
    samples = [(0.0, 1.0), (-1.0, 1.0), (None, None), (math.nan, 1.0), (5.0, None)]
    rows = run(
        telemetry_row(0, ir=reading, distance=distance) for reading, distance in samples
    )
    assert count_exclusions(table(spark, "telemetry", rows * 2)).collect() == [
        (1, 5, 3, 1, 1)
    ]


def test_fit_network_supports_custom_cpts_per_group(spark):
    weather = CategoricalVariable("weather", ("sun", "rain"))
    wet = CategoricalVariable("wet", (False, True))
    rows = [
        ("north", "sun", False),
        ("north", "sun", False),
        ("north", "sun", True),
        ("north", None, True),
    ]
    features_df = create_literal_df(
        spark,
        [*rows, ("north", "rain", None)],
        "site string, weather string, wet boolean",
    )
    model_df = cpts.fit_network(
        features_df,
        [cpts.Cpt("wet", wet, (weather,), cpts.frequency_estimator(0.0))],
        by=["site"],
    )
    expected = [
        ("north", 0, 0, 0),
        ("north", 0, 0, 0),
        ("north", 2, 3, 2 / 3),
        ("north", 1, 3, 1 / 3),
    ]
    assert (
        values(model_df, "site", "n", "total", "p", by=["parents", "outcome"])
        == expected
    )


def test_normalize_weights_returns_zero_for_all_zero_group(spark):
    weights = [(1, "a", 1), (2, "a", 3), (3, "b", 0), (4, "b", 0)]
    weights_df = create_literal_df(spark, weights, "seq int, row string, weight double")
    assert values(cpts.normalize_weights(weights_df, ["row"], "weight"), "p") == [
        0.25,
        0.75,
        0,
        0,
    ]


def test_learn_cpts_reports_missing_required_columns(spark, tmp_path):
    table(spark, "telemetry", sample_log()).drop("doors", "x").write.parquet(
        str(tmp_path / "telemetry.parquet")
    )
    with pytest.raises(ValueError, match="missing required columns: doors$"):
        learning.learn_cpts(spark, str(tmp_path))


def test_load_model_filters_to_single_group(spark, odd_dir, out):
    models_df = learning.cpts_by_surface_speed(spark, odd_dir, out)
    surface, speed = (
        models_df.filter("surface IS NULL").select("surface", "speed").first()
    )
    loaded_df = load_model(spark, out, surface=surface, speed=speed)
    assert loaded_df.count() == 49
    expected_df = models_df.filter(
        models_df.surface.isNull() & models_df.speed.eqNullSafe(speed)
    )
    assert_same_rows(loaded_df, expected_df.drop("surface", "speed"))
