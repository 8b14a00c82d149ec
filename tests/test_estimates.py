"""Tests that compare iterative and approximate jobs with brute-force reference implementations."""

import collections
import graphlib
import itertools
import math

import numpy as np
import pytest

from tests.helpers import telemetry_row, query, run, table, values
from wallwalk.functions.classes import (
    BUMP,
    IR,
    VARIABLES,
    WALL,
    WALL_PROBABILITY_COLUMNS,
)
from wallwalk.models.evaluation import bootstrap_door_rates
from wallwalk.models.ir_classes import fit_ir_classes
from wallwalk.models.robust_calibration import fit_huber
from wallwalk.models.structure import NODES
from wallwalk.operators.grid import create_literal_df
from wallwalk.plans import beliefs, health, learning, maps, sql
from wallwalk.reports.corridors import coverage
from wallwalk.sources.versions import read_published


def query_sorted_rows(statement_name: str, data_dir: str) -> list[dict]:
    return query(
        data_dir,
        f"SELECT * FROM ({sql.build_statement(statement_name)}) ORDER BY run_id, t_us, seq",
    ).to_pylist()


def cpt_cell_keys(door: bool, bump: str, ir: str, wall: str) -> list[tuple]:
    return [
        ("prior", "", str(door)),
        ("ir", "", ir),
        ("bumps", str(door), bump),
        ("wall", f"{ir}|{door}", wall),
    ]


def test_expectation_maximization_matches_row_by_row_reference(spark, odd_dir):
    evidence = query_sorted_rows("telemetry_evidence", odd_dir)
    row_counts = collections.Counter(
        tuple(row[v.column] for v in VARIABLES) for row in evidence
    )
    cells = {
        cell
        for assignment in itertools.product(*(v.values for v in VARIABLES))
        for cell in cpt_cell_keys(*assignment)
    }
    p = dict.fromkeys(cells, 1.0)
    for _ in range(20):
        n, totals = collections.Counter(), collections.Counter()
        for row, count in row_counts.items():
            completions = itertools.product(
                *(
                    v.values if observed is None else [observed]
                    for v, observed in zip(VARIABLES, row)
                )
            )
            weights = {
                assignment: math.prod(p[cell] for cell in cpt_cell_keys(*assignment))
                for assignment in completions
            }
            for assignment, weight in weights.items():
                for cell in cpt_cell_keys(*assignment):
                    n[cell] += count * weight / sum(weights.values())
                    totals[cell[:2]] += count * weight / sum(weights.values())
        p = {
            c: (n[c] + 1) / (totals[c[:2]] + 4) if c[1] else n[c] / totals[c[:2]]
            for c in cells
        }

    model = learning.cpts_from_incomplete_rows(spark, odd_dir).collect()
    assert len(model) == 36
    for row in model:
        assert (row.n, row.p) == pytest.approx((n[row[:3]], p[row[:3]]))


def test_iterative_learners_handle_empty_input(spark, empty_dir):
    model_df = learning.cpts_from_incomplete_rows(spark, empty_dir)
    uniform_cpts = {
        ("prior", 0, 0.5),
        ("ir", 0, 1 / 3),
        ("bumps", 0, 0.25),
        ("wall", 0, 0.25),
    }
    assert set(model_df.select("cpt", "n", "p").collect()) == uniform_cpts
    assert learning.learn_network_structure(spark, empty_dir).isEmpty()
    expected = [
        ("Low", 0, None, 500),
        ("Medium", 0, None, 1500),
        ("High", 0, None, None),
    ]
    assert learning.learn_ir_classes(spark, empty_dir).collect() == expected


def is_acyclic(graph) -> bool:
    try:
        graphlib.TopologicalSorter(
            {family.child: family.parents.split("|") for family in graph}
        ).prepare()
    except graphlib.CycleError:
        return False
    return True


def test_learned_structure_maximizes_bic_over_all_dags(spark, medium_dir):
    rows = query_sorted_rows("telemetry_features", medium_dir)
    families = learning.learn_network_structure(spark, medium_dir).collect()
    assert len(families) == 32
    for family in families:
        child, parents = NODES[family.child], [
            NODES[name] for name in family.parents.split("|") if name
        ]
        parent_values = [
            tuple(row[parent.column] for parent in parents) for row in rows
        ]
        totals = collections.Counter(parent_values)
        counts = collections.Counter(
            zip(parent_values, (row[child.column] for row in rows))
        )
        log_likelihood = sum(
            n * math.log(n / totals[cell[0]]) for cell, n in counts.items()
        )
        n_free_params = (len(child.values) - 1) * math.prod(
            len(parent.values) for parent in parents
        )
        assert (family.log_likelihood, family.bic) == pytest.approx(
            (log_likelihood, log_likelihood - math.log(len(rows)) / 2 * n_free_params)
        )

    dags = filter(
        is_acyclic,
        itertools.product(
            *([f for f in families if f.child == child] for child in NODES)
        ),
    )
    chosen = [family for family in families if family.chosen]
    assert sorted(family.child for family in chosen) == sorted(NODES) and is_acyclic(
        chosen
    )
    assert sum(f.bic for f in chosen) == pytest.approx(
        max(sum(f.bic for f in graph) for graph in dags), rel=1e-10
    )


@pytest.mark.parametrize(
    "readings",
    [
        np.random.default_rng(0).integers(0, 4096, 500).astype(float),
        np.random.default_rng(1).exponential(3000, 60),
        np.array([0, 499.99, 500, 500.01, 1500, 1500.01]),
        np.array([1.0, 2.0, 3000.0]),
    ],
    ids=["whole numbers", "beyond the range", "on the edges", "an empty class"],
)
def test_ir_classes_match_reference_k_means(spark, readings):
    edges = np.array([500.0, 1500.0])
    labels, previous_labels = (readings >= edges[0]).astype(int) + (
        readings > edges[1]
    ), None
    while len(set(labels)) == 3 and not np.array_equal(labels, previous_labels):
        centroids = np.array([readings[labels == label].mean() for label in range(3)])
        edges = (centroids[1:] + centroids[:-1]) / 2
        labels, previous_labels = (readings >= edges[0]).astype(int) + (
            readings > edges[1]
        ), labels

    rows = run(
        telemetry_row(0, ir=value)
        for value in [*readings, -1.0, math.nan, math.inf, None]
    )
    for label, row in enumerate(
        fit_ir_classes(table(spark, "telemetry", rows + rows[:2])).collect()
    ):
        members = readings[labels == label]
        expected = (
            IR.values[label],
            len(members),
            members.mean() if len(members) else None,
            [*edges, None][label],
        )
        assert tuple(row) == pytest.approx(expected)


def test_wall_filter_matches_per_run_forward_algorithm(spark, odd_dir):
    features = query_sorted_rows("telemetry_features", odd_dir)
    runs = [
        list(rows) for _, rows in itertools.groupby(features, lambda row: row["run_id"])
    ]
    transition, emission = np.ones((4, 4)), np.ones((4, 3))
    for rows in runs:
        wall_states = [WALL.values.index(row["wall_cat"]) for row in rows]
        np.add.at(
            emission, (wall_states, [IR.values.index(row["ir_cat"]) for row in rows]), 1
        )
        for state_pair in itertools.pairwise(wall_states):
            transition[state_pair] += 1
    transition, emission = (
        counts / counts.sum(axis=1, keepdims=True) for counts in (transition, emission)
    )

    expected = []
    for rows in runs:
        predicted = np.full(4, 0.25)
        for row in rows:
            weights = predicted * emission[:, IR.values.index(row["ir_cat"])]
            expected.append((row["run_id"], row["seq"], *(weights / weights.sum())))
            predicted = weights / weights.sum() @ transition
    result = values(
        beliefs.wall_belief_filter(spark, odd_dir),
        "run_id",
        "seq",
        *WALL_PROBABILITY_COLUMNS,
        by=["run_id", "seq"],
    )
    np.testing.assert_allclose(result, sorted(expected), rtol=1e-9)


def huber_loss(x: np.ndarray, y: np.ndarray, intercept: float, slope: float) -> float:
    abs_residuals = np.abs(y - intercept - slope * x)
    return np.where(
        abs_residuals <= 50, abs_residuals**2 / 2, 50 * (abs_residuals - 25)
    ).sum()


def lowest(convex_fn, low: float, high: float) -> float:
    for _ in range(60):
        left = low + (high - low) * 0.45
        right = low + (high - low) * 0.55
        low, high = (low, right) if convex_fn(left) < convex_fn(right) else (left, high)
    return convex_fn(low)


def assert_minimizes_huber_loss(
    spark, datasets: list[tuple[np.ndarray, np.ndarray]]
) -> None:
    unusable_points = [
        (5.0, 1.0),
        (5.0, 2.0),
        (6.0, -1.0),
        (math.nan, 1.0),
        (7.0, math.inf),
        (None, None),
    ]
    points = [
        (robot_id, point)
        for robot_id, dataset in enumerate(datasets)
        for point in zip(*dataset)
    ]
    points += [(-1, point) for point in unusable_points]
    rows = [
        {"robot_id": robot_id, "true_cm": x, "ir": y} for robot_id, (x, y) in points
    ]
    fits = sorted(fit_huber(table(spark, "calibration_samples", rows)).collect())
    for fit, (x, y) in zip(fits, datasets, strict=True):
        min_loss = lowest(
            lambda slope: lowest(
                lambda intercept: huber_loss(x, y, intercept, slope), -1e5, 1e5
            ),
            -1e4,
            1e4,
        )
        assert fit.n == len(x)
        assert (fit.loss, huber_loss(x, y, fit.cal_a, fit.cal_b)) == pytest.approx(
            (min_loss, min_loss), abs=1e-4, rel=0
        )


def generate_noisy_samples(
    rng: np.random.Generator, size: int, outlier_fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    x = np.append(rng.integers(2, 12, size - 2), [2, 11]).astype(float)
    is_outlier = rng.random(size) < outlier_fraction
    return (
        x,
        np.where(
            is_outlier, rng.uniform(0, 4095, size), rng.normal(2000 - 150 * x, 20)
        ).round(),
    )


def test_robust_calibration_minimizes_huber_loss(spark):
    rng = np.random.default_rng(0)
    datasets = [
        generate_noisy_samples(rng, size, outlier_fraction)
        for size in (2, 3, 4, 9, 60)
        for outlier_fraction in (0.1, 1)
    ]
    assert_minimizes_huber_loss(
        spark, [*datasets, (np.array([2.0, 2, 9, 9]), np.array([0.0, 4000, 10, 3000]))]
    )


def test_robust_calibration_handles_many_samples_per_cell(spark):
    rng = np.random.default_rng(1)
    assert_minimizes_huber_loss(
        spark,
        [
            generate_noisy_samples(rng, 20_000, 0.2),
            generate_noisy_samples(rng, 400, 0.05),
            generate_noisy_samples(rng, 10, 0.05),
        ],
    )


def test_bootstrap_standard_errors_match_run_level_resampling(spark, large_dir):
    features = query(large_dir, sql.build_statement("telemetry_features")).to_pandas()
    per_cell = features.groupby(["run_id", BUMP.column, WALL.column]).door.agg(
        ["sum", "count"]
    )
    per_run = per_cell.unstack([1, 2], fill_value=0)
    resample_weights = np.random.default_rng(0).multinomial(
        len(per_run), np.full(len(per_run), 1 / len(per_run)), size=4000
    )
    result = beliefs.door_rate_bootstrap(spark, large_dir).collect()
    assert len(result) == 16 and any(row.std_error for row in result)
    for row in result:
        if row[:2] not in per_run["sum"]:
            assert row[2:] == (0, None, None)
            continue
        door_counts = per_run["sum"][row[:2]].to_numpy()
        row_counts = per_run["count"][row[:2]].to_numpy()
        assert (row.door_runs, row.p_door) == pytest.approx(
            ((door_counts > 0).sum(), door_counts.sum() / row_counts.sum())
        )
        expected_std_error = (
            np.std((resample_weights @ door_counts) / (resample_weights @ row_counts))
            if row.door_runs >= 20
            else None
        )
        assert row.std_error == pytest.approx(expected_std_error, rel=0.15)


def test_bootstrap_standard_errors_do_not_depend_on_row_order(spark):
    rows = [
        (run_id, "0", WALL.values[0], step % (run_id + 2) == 0)
        for run_id in range(25)
        for step in range(30)
    ]
    schema = "run_id bigint, bump_cat string, wall_cat string, door boolean"
    baseline_df = bootstrap_door_rates(create_literal_df(spark, rows, schema))
    reordered_df = bootstrap_door_rates(
        create_literal_df(spark, rows[::-1], schema).repartition(5)
    )
    assert baseline_df.dropna().collect() == reordered_df.dropna().collect() != []


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_quantiles_are_within_rank_error_bound(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    sorted_values_sql = f"""SELECT robot_id, channel, list(ir ORDER BY ir) AS ascending FROM ({sql.build_statement("channel_values")})
                JOIN runs USING (run_id) WHERE robot_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(health.ir_quantiles_approx(spark, data_dir).collect())
    for estimate, exact in zip(
        estimates, query(data_dir, sorted_values_sql).to_pylist(), strict=True
    ):
        sorted_values = np.array(exact["ascending"])
        assert estimate[:3] == (exact["robot_id"], exact["channel"], len(sorted_values))
        for quantile, value in zip((0.05, 0.5, 0.95, 0.99), estimate[3:]):
            ranks = np.flatnonzero(sorted_values == value) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_values)).min()
                <= 0.005 * len(sorted_values) + 1
            )


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_stored_sketches_approximate_exact_corridor_coverage(
    request, spark, folder, out
):
    data_dir = request.getfixturevalue(folder)
    exact_counts_sql = """
        SELECT corridor_id, date_trunc('week', ts)::DATE AS week_start, count(DISTINCT (run_id, seq)) AS poses,
            count(DISTINCT (floor(pose.x / 10)::BIGINT, floor(pose.y / 10)::BIGINT)) AS cells
        FROM readings JOIN runs USING (run_id)
        WHERE kind = 'pose' AND isfinite(pose.x) AND isfinite(pose.y) AND corridor_id IS NOT NULL
        GROUP BY GROUPING SETS ((corridor_id, week_start), (corridor_id))"""
    expected = {
        (row["corridor_id"], row["week_start"]): row
        for row in query(data_dir, exact_counts_sql).to_pylist()
    }
    estimates = maps.corridor_coverage_approx(spark, data_dir, out).collect()
    assert {row[:2] for row in estimates} == expected.keys()
    for row in estimates:
        assert row.poses == expected[row[:2]]["poses"]
        assert row.cells == pytest.approx(expected[row[:2]]["cells"], rel=0.03)
    assert set(
        coverage(read_published(spark, out, "weekly_sketches")).collect()
    ) == set(estimates)
