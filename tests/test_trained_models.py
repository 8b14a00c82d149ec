"""Tests that evaluate models on held-out runs or on synthetic runs with known ground truth."""

import cmath
import itertools
import math
import random

import numpy as np
import pytest

from tests.helpers import (
    at,
    bump,
    ir,
    telemetry_row,
    pose,
    query,
    run,
    table,
    values,
    write_tables,
)
from wallwalk.functions.classes import WALL_PROBABILITY_COLUMNS
from wallwalk.models import hidden_states
from wallwalk.models.marks import get_marked_runs, filter_valid_marks
from wallwalk.models.motion import fit_motion_network, with_motion_belief
from wallwalk.operators.grid import create_literal_df
from wallwalk.operators.intervals import flag_covered
from wallwalk.operators.slices import SLICE_SECONDS_KEY
from wallwalk.plans import beliefs, classifiers, maps
from wallwalk.session import materialize, overridden
from wallwalk.sources.tables import read_table
from wallwalk.sources.versions import get_current_folder, read_published

IR_RECORDS_SQL = "SELECT DISTINCT run_id, seq FROM readings WHERE kind = 'ir'"


def read_report(spark, output_dir: str, name: str) -> list:
    return spark.read.csv(
        f"{get_current_folder(spark, output_dir)}/{name}", header=True, inferSchema=True
    ).collect()


def test_door_classifier_outperforms_fixed_scores_on_held_out_runs(
    spark, medium_dir, out
):
    scored = classifiers.door_classifier(spark, medium_dir, out).toArrow().to_pandas()
    assert (
        len(scored) == query(medium_dir, IR_RECORDS_SQL).num_rows
        and scored.p_door.between(0, 1).all()
    )
    held_out = scored[scored.split == "test"]
    is_door = held_out.label.astype(bool)
    auc = (held_out.p_door.rank()[is_door].mean() - (is_door.sum() + 1) / 2) / (
        ~is_door
    ).sum()
    reported_auc = dict(read_report(spark, out, "test_auc"))
    assert reported_auc["model"] == pytest.approx(auc)
    assert auc > 0.9 > reported_auc["fixed_scores"]


def test_door_classifier_does_not_leak_test_labels_or_future_readings(
    spark, odd_tables, odd_dir, tmp_path
):
    marks = [
        mark | {"end_us": 10**9} if mark["run_id"] % 5 == 0 else mark
        for mark in odd_tables["door_marks"]
    ]
    readings = [
        row for row in odd_tables["readings"] if row["run_id"] % 5 or row["t_us"] < 70e6
    ]
    modified_dir = write_tables(tmp_path, {"readings": readings, "door_marks": marks})
    before, after = (
        classifiers.door_classifier(spark, data_dir).collect()
        for data_dir in (odd_dir, modified_dir)
    )
    assert {(row.run_id, row.seq, row.p_door) for row in after} < {
        (row.run_id, row.seq, row.p_door) for row in before
    }

    labels_sql = """
        SELECT r.run_id, seq, CASE WHEN count(mark_id) = 0 THEN 'unmarked' WHEN r.run_id % 5 = 0 THEN 'test'
            ELSE 'train' END AS split, bool_or(t_us BETWEEN start_us AND end_us) AS label
        FROM readings r LEFT JOIN door_marks m ON m.run_id = r.run_id AND start_us <= end_us
        WHERE kind = 'ir' GROUP BY r.run_id, seq"""
    expected = [tuple(row.values()) for row in query(odd_dir, labels_sql).to_pylist()]
    assert sorted(row[:4] for row in before) == sorted(expected)


@pytest.mark.parametrize(("marked_run", "p_door"), [(1, 1.0), (5, 0.5)])
def test_door_probability_is_constant_when_training_data_lacks_a_class(
    spark, tmp_path, marked_run, p_door
):
    readings = [row for run_id in (1, 5) for row in run([ir(0, 0), ir(1, 900)], run_id)]
    marks = [{"mark_id": 1, "run_id": marked_run, "start_us": 0, "end_us": 10**6}]
    scored = classifiers.door_classifier(
        spark, write_tables(tmp_path, {"readings": readings, "door_marks": marks})
    )
    assert values(scored, "p_door") == [p_door] * 4


def test_surface_classifier_is_accurate_on_held_out_runs(spark, large_dir, out):
    held_out = (
        classifiers.surface_classifier(spark, large_dir, out)
        .where("split = 'test'")
        .collect()
    )
    n_correct = sum(row.predicted == row.label for row in held_out)
    assert n_correct / len(held_out) > 0.8
    assert sum(
        row.n_runs * row.accuracy for row in read_report(spark, out, "test_accuracy")
    ) == pytest.approx(n_correct)


@pytest.mark.parametrize(
    ("surfaces", "predicted"),
    [({1: " Felt", 5: "tile"}, "felt"), ({1: " ", 5: "tile"}, None)],
)
def test_surface_classifier_predicts_only_labels_seen_in_training(
    spark, tmp_path, surfaces, predicted
):
    telemetry = [
        row for run_id in (1, 5, 6) for row in run([telemetry_row(0, x=None)], run_id)
    ]
    runs = [
        {"run_id": run_id, "started_at": at(0), "surface": surface}
        for run_id, surface in surfaces.items()
    ]
    result = classifiers.surface_classifier(
        spark, write_tables(tmp_path, {"telemetry": telemetry, "runs": runs})
    )
    assert values(result, "predicted", by="run_id") == [predicted] * 3


def test_rare_surface_spellings_do_not_add_classes(spark, tmp_path, out):
    surfaces = {
        1: "felt",
        2: "felt",
        3: "tile",
        4: "tile",
        6: "flet",
        7: "tiel",
        8: "a felt",
    }
    telemetry = [
        row
        for run_id in surfaces
        for row in run([telemetry_row(0), telemetry_row(1, x=50.0 * run_id)], run_id)
    ]
    runs = [
        {"run_id": run_id, "surface": surface, "speed": 300}
        for run_id, surface in surfaces.items()
    ]
    data_dir = write_tables(tmp_path / "data", {"telemetry": telemetry, "runs": runs})
    result = classifiers.surface_classifier(spark, data_dir, out, max_surfaces=2)
    assert values(result, "label", by="run_id") == list(surfaces.values())
    assert set(values(result, "predicted", by="run_id")) == {"felt", "tile"}


def test_hmm_recovers_hidden_states_without_labels(spark, tmp_path):
    rng, rows, true_states = random.Random(0), [], []
    for run_id in range(6):
        states = (["wall"] * 40 + ["obstacle"] * 8 + ["doorway"] * 15) * 5
        records = []
        for step, state in enumerate(states):
            observed = (
                state
                if rng.random() < 0.85
                else rng.choice(["wall", "doorway", "obstacle"])
            )
            record = ir(
                step / 4,
                1200 if observed == "doorway" else 40,
                front=90 if observed == "obstacle" else 1,
            )
            outlier = (
                bump(step / 4)
                if state == "obstacle"
                else ir(step / 4, None, None, None)
            )
            records.append(outlier if rng.random() < 0.05 else record)
        rows += run(records, run_id)
        true_states += states
    labelled = classifiers.learn_hidden_corridor_states(
        spark, write_tables(tmp_path, {"readings": rows + rows[:9]})
    )
    predictions = values(labelled, "state", by=["run_id", "seq"])
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in zip(predictions, true_states, strict=True)
            ]
        )
        > 0.96
    )


def test_hmm_fit_is_independent_of_slice_size(spark, odd_dir):
    observations = hidden_states.observe(read_table(spark, odd_dir, "readings"))
    fits = []
    for slice_s in (2, 10**6):
        with overridden(spark, {SLICE_SECONDS_KEY: slice_s}):
            fits.append(hidden_states.fit_hmm(observations, max_iterations=2))
    sliced, unsliced = fits
    for param in ("initial", "transition", "emission"):
        np.testing.assert_allclose(
            getattr(sliced.chain, param), getattr(unsliced.chain, param), rtol=1e-9
        )
    assert hidden_states.hmm_fit_to_dataframe(spark, sliced).select(
        "iterations", "converged"
    ).first() == (2, False)


def test_hmm_doorway_precision_and_recall_against_door_marks(spark, medium_dir):
    marks = read_table(spark, medium_dir, "door_marks")
    labelled = classifiers.learn_hidden_corridor_states(spark, medium_dir).join(
        get_marked_runs(marks), "run_id"
    )
    rows = (
        flag_covered(materialize(labelled), filter_valid_marks(marks), "marked")
        .toArrow()
        .to_pandas()
    )
    is_doorway = rows.state == "doorway"
    assert rows.marked[is_doorway].mean() > 0.8 and is_doorway[rows.marked].mean() > 0.7


def test_alignment_corrects_known_drift(spark, tmp_path):
    rng, rows = random.Random(0), []
    for run_id in range(12):
        drift = cmath.rect(rng.uniform(0.98, 1.02), math.radians(rng.uniform(-1, 1)))
        positions = [(t, complex(0, 100 * t) * drift) for t in range(0, 61, 2)]
        outliers = [bump(32)] if run_id == 0 else []
        rows += run(
            [
                *(pose(t, z.real, z.imag) for t, z in positions),
                *map(bump, (11, 31, 51)),
                *outliers,
            ],
            run_id,
        )
    unmatched_run = run(
        [pose(0, 0.0, 0.0), bump(1), pose(2, math.nan, 1.0), pose(60, 7.0, 9.0)],
        run_id=99,
    )
    runs = [
        {"run_id": run_id, "corridor_id": 1, "started_at": at(0)}
        for run_id in range(12)
    ]
    aligned = maps.align_run_trajectories(
        spark,
        write_tables(tmp_path, {"readings": rows + unmatched_run * 2, "runs": runs}),
    )

    *endpoints, unmatched_endpoint = values(
        aligned.where("t_us = 60000000"),
        "x",
        "y",
        "aligned_x",
        "aligned_y",
        by="run_id",
    )
    stddev = np.std(endpoints, axis=0)
    assert math.hypot(*stddev[2:]) < 0.1 * math.hypot(*stddev[:2])
    assert unmatched_endpoint == (7, 9, 7, 9)


def test_alignment_converges_for_all_runs_in_corridor_with_many_doors(
    spark, tmp_path, out
):
    rng, rows = random.Random(1), []
    for run_id in range(12):
        drift = cmath.rect(rng.uniform(0.9995, 1.0005), rng.uniform(-0.0005, 0.0005))
        positions = [(t, complex(0, 100 * t) * drift) for t in range(0, 3601, 30)]
        rows += run(
            [
                *(pose(t, z.real, z.imag) for t, z in positions),
                *map(bump, range(15, 3600, 30)),
            ],
            run_id,
        )
    runs = [
        {"run_id": run_id, "corridor_id": 1, "started_at": at(0)}
        for run_id in range(12)
    ]
    maps.align_run_trajectories(
        spark, write_tables(tmp_path, {"readings": rows, "runs": runs}), out
    )
    fits = read_published(spark, out, "corrections").toArrow().to_pandas()
    assert len(fits) == 12 and (fits.shared_sites == 120).all() and fits.converged.all()
    assert fits.residual_after_mm.max() < 0.05 * fits.residual_before_mm.mean()


def test_alignment_reduces_wall_position_variance_across_runs(spark, large_dir):
    """Evaluate on the straight segments before and after a corridor's corner, which are not used to fit the alignment."""
    poses = maps.align_run_trajectories(spark, large_dir).toArrow().to_pandas()

    def compute_stddev_ratio(segment_filter: str, axis: str) -> float:
        walls = (
            poses.query(segment_filter)
            .groupby(["corridor_id", "run_id"])[[axis, f"aligned_{axis}"]]
            .median()
        )
        before, after = walls.groupby("corridor_id").std().mean()
        return after / before

    assert (
        compute_stddev_ratio("1800 < y < 2400 and abs(x) < 200 and t_us < 60e6", "x")
        < 0.8
    )
    assert compute_stddev_ratio("600 < x < 1500", "y") < 1


def test_motion_belief_matches_bayes_rule(spark):
    samples = [(False, 100.0, 90.0)] * 6 + [
        (False, 900.0, 90.5),
        (True, 900.0, 120.0),
        (True, 900.0, 271.0),
    ]
    door_counts = itertools.accumulate(is_door for is_door, _, _ in samples)
    rows = [
        telemetry_row(t, doors=int(n), ir=v, distance=v, heading=h)
        for t, (n, (_, v, h)) in enumerate(zip(door_counts, samples))
    ]
    runs = table(spark, "runs", [{"run_id": 1, "speed": 100}])
    model = fit_motion_network(table(spark, "telemetry", run(rows)), runs)

    input_rows = [(1, [3, 0, 0, 800], 30, 100), (2, [], None, None)]
    readings = create_literal_df(
        spark, input_rows, "seq int, sensors array<bigint>, angle double, speed int"
    )
    scored = with_motion_belief(readings, model)
    joint_door = 2 / 9 * 3 / 5 * 2 / 5 * 3 / 5
    joint_no_door = 7 / 9 * 2 / 10 * 1 / 10 * 8 / 10
    posterior = joint_door / (joint_door + joint_no_door)
    with_evidence, without_evidence = values(scored, "belief", "p_close")
    assert with_evidence == pytest.approx(
        (posterior, posterior * 3 / 6 + (1 - posterior) * 2 / 5)
    )
    assert without_evidence == (pytest.approx(2 / 9), None)


def test_motion_belief_is_computed_for_every_ir_record(spark, odd_dir):
    scored = beliefs.belief_from_motion_config(spark, odd_dir).toArrow().to_pandas()
    assert (
        len(scored) == query(odd_dir, IR_RECORDS_SQL).num_rows
        and scored.belief.between(0, 1).all()
    )
    np.testing.assert_allclose(
        scored[scored.ir_cat.notna()][list(WALL_PROBABILITY_COLUMNS)].sum(axis=1), 1
    )
