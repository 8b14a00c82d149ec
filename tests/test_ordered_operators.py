"""Compare the time-sliced operators with a reference loop or window per run, across a range of slice lengths."""

import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, values
from wallwalk.functions.clock import seconds_to_micros
from wallwalk.operators import running
from wallwalk.operators.asof import asof_join, build_tick_grid
from wallwalk.operators.cleaning import count_records
from wallwalk.operators.cooldown import debounce
from wallwalk.operators.grid import complete_grid, create_literal_df
from wallwalk.operators.intervals import flag_covered, merge_intervals
from wallwalk.operators.markov import (
    HmmParams,
    compute_state_probabilities,
    normalize_last_axis,
)
from wallwalk.operators.median import exact_median
from wallwalk.operators.slices import SLICE_SECONDS_KEY
from wallwalk.session import overridden

SCHEMA = "run_id bigint, t_us bigint, seq bigint, value bigint"


@pytest.fixture(params=[0.75, 11, 10_000])
def any_slices(request, spark):
    """Use slices both shorter and longer than the debounce interval, with Arrow batches small enough to split them."""
    with overridden(
        spark,
        {
            SLICE_SECONDS_KEY: request.param,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
        },
    ):
        yield


def events(seed: int = 0) -> list[tuple]:
    """Generate sorted rows for regular, jittery and sparse runs, including ties, negative timestamps and nulls."""
    rng, rows = random.Random(seed), []
    for run_id, gaps in enumerate(
        [[0.25], [0, 0.1, 0.25, 1], [0, 1, 5, 40], [5], [0.000001, 4.999999]]
    ):
        timestamps = itertools.accumulate(
            (seconds_to_micros(rng.choice(gaps)) for _ in range(150)),
            initial=seconds_to_micros(-3),
        )
        seq_numbers = rng.sample(range(-100, 1000), 151)
        rows += [
            (run_id, t_us, seq, rng.choice([None, None, rng.randint(-9, 9)]))
            for t_us, seq in zip(timestamps, seq_numbers)
        ]
    return sorted([*rows, (9, 0, 1, None)])


def group_by_run(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in itertools.groupby(rows, key=lambda row: row[0])]


def test_running_aggregates_match_window_over_whole_run(spark, any_slices):
    df = create_literal_df(spark, events(), SCHEMA)
    value = F.col("value")
    run_window = Window.partitionBy("run_id").orderBy("t_us", "seq")
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = run_window.rowsBetween(0, Window.unboundedFollowing)
    aggregate_pairs = {
        "latest": (running.latest(value), F.last(value, True).over(run_window)),
        "previous": (
            running.previous(value),
            F.last(value, True).over(preceding_window),
        ),
        "upcoming": (
            running.upcoming(value),
            F.first(value, True).over(following_window),
        ),
        "count": (
            running.running_count(value > 0),
            F.count_if(value > 0).over(run_window),
        ),
        "sum": (
            running.running_sum(value),
            F.zeroifnull(F.sum(value).over(run_window)),
        ),
        "max": (
            running.running_max(value, inclusive=False),
            F.max(value).over(preceding_window),
        ),
        "min": (
            running.running_min(value, backward=True),
            F.min(value).over(following_window),
        ),
    }
    assert_same_rows(
        running.with_running_aggregates(
            df, {name: sliced for name, (sliced, _) in aggregate_pairs.items()}
        ),
        df.withColumns(
            {name: reference for name, (_, reference) in aggregate_pairs.items()}
        ),
    )


@pytest.mark.parametrize(
    "make", [running.previous, lambda value: running.running_count(value > 0)]
)
def test_running_aggregates_ignore_duplicates(spark, make):
    aggregates = {"result": make(F.col("value"))}
    duplicated_df = create_literal_df(spark, events() + events()[::3] * 2, SCHEMA)
    unique_df = create_literal_df(spark, events(), SCHEMA)
    assert_same_rows(
        running.with_running_aggregates(duplicated_df, aggregates, drop_repeats=True),
        running.with_running_aggregates(unique_df, aggregates),
    )


def test_running_sum_requires_deduplicated_input(spark):
    with pytest.raises(ValueError, match="before a running sum"):
        running.with_running_aggregates(
            create_literal_df(spark, [], SCHEMA),
            {"sum": running.running_sum(F.lit(1))},
            drop_repeats=True,
        )


def test_debounce_matches_reference_loop(spark, any_slices):
    min_gap_us, expected = seconds_to_micros(5), []
    for run_rows in group_by_run(events()):
        debounced_rows = run_rows[:1]
        for row in run_rows:
            if row[1] - debounced_rows[-1][1] >= min_gap_us:
                debounced_rows.append(row)
        expected += [
            (*row, row_number) for row_number, row in enumerate(debounced_rows, start=1)
        ]
    result_df = debounce(
        create_literal_df(spark, events() + events()[::4], SCHEMA), min_gap_us, "number"
    )
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_linear_search(spark, forward):
    left_rows = events(seed=1)
    right_rows = events()[:-40]
    expected = []
    for run_id, t_us, seq, _ in left_rows:
        candidates = [
            row
            for row in right_rows
            if row[0] == run_id and (row[1] >= t_us if forward else row[1] <= t_us)
        ]
        expected.append(
            (
                run_id,
                t_us,
                seq,
                candidates[0 if forward else -1][3] if candidates else None,
            )
        )
    left_df = create_literal_df(spark, left_rows, SCHEMA).drop("value")
    right_df = create_literal_df(spark, right_rows, SCHEMA)
    assert (
        sorted(asof_join(left_df, right_df, ["value"], forward=forward).collect())
        == expected
    )


def test_tick_grid_fills_gap_spanning_multiple_blocks(spark):
    df = create_literal_df(
        spark,
        [(1, seconds_to_micros(10_000.4)), (2, 0), (3, -1)],
        "run_id bigint, t_us bigint",
    )
    expected = [*((1, tick * 500_000) for tick in range(20_001)), (2, 0)]
    assert sorted(build_tick_grid(df, 0.5).collect()) == expected


@pytest.mark.parametrize("merge_touching", [False, True])
def test_merge_intervals_matches_sweep_line(spark, merge_touching):
    intervals = [
        (run_id, t_us, t_us + seconds_to_micros(60 if value == 9 else 1))
        for run_id, t_us, _, value in events()
    ]
    expected = []
    for run_id, start, end in sorted(intervals):
        if (
            expected
            and expected[-1][0] == run_id
            and start < expected[-1][2] + merge_touching
        ):
            _, merged_start, merged_end, count = expected.pop()
            expected.append((run_id, merged_start, max(merged_end, end), count + 1))
        else:
            expected.append((run_id, start, end, 1))
    intervals_df = create_literal_df(
        spark, intervals, "run_id bigint, start_us bigint, end_us bigint"
    )
    assert (
        sorted(
            merge_intervals(
                intervals_df, F.count("*"), merge_touching=merge_touching
            ).collect()
        )
        == expected
    )


def test_flag_covered_matches_any_interval_with_inclusive_bounds(spark):
    points_df = create_literal_df(
        spark,
        [(1, seconds_to_micros(t)) for t in (0, 1, 3, 50, 51, 60)],
        "run_id bigint, t_us bigint",
    )
    intervals = [
        (1, seconds_to_micros(1), seconds_to_micros(50)),
        (1, seconds_to_micros(2), seconds_to_micros(2.5)),
        (1, seconds_to_micros(60), seconds_to_micros(60)),
        (2, 0, seconds_to_micros(99)),
    ]
    flagged_df = flag_covered(
        points_df,
        create_literal_df(
            spark, intervals, "run_id bigint, start_us bigint, end_us bigint"
        ),
        "inside",
    )
    assert values(flagged_df, "inside", by="t_us") == [
        False,
        True,
        True,
        True,
        False,
        True,
    ]


def test_exact_median_of_odd_even_tied_and_null_groups(spark):
    groups = {
        1: [5],
        2: [1, 2**30],
        3: [7, 7, 7, 2**25],
        None: [0, 3, 2**21, 2**21, 2**40, 1],
    }
    rows = [
        (key, value)
        for key, group_values in groups.items()
        for value in [*group_values, None]
    ]
    medians_df = exact_median(
        create_literal_df(spark, rows, "key int, value bigint"),
        ["key"],
        "value",
        "median",
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(group_values) for key, group_values in groups.items()
    }


def test_count_records_deduplicates_across_full_seq_range(spark):
    rows = [
        (1, seq)
        for seq in (-(2**63), -65, -1, 0, 63, 63, 64, 127, 2**63 - 1, 2**63 - 1)
    ]
    conditions = {
        "all": F.lit(True),
        "negative": F.col("seq") < 0,
        "none": F.lit(None).cast("boolean"),
    }
    assert count_records(
        create_literal_df(spark, rows, "run_id bigint, seq bigint"), conditions
    ).collect() == [(1, 8, 3, 0)]


def test_complete_grid_adds_missing_combinations(spark):
    counts_df = create_literal_df(
        spark,
        [("a", True, 3, 0.5)],
        "letter string, flag boolean, n bigint, mean double",
    )
    grid_df = complete_grid(
        counts_df, {"letter": ["a", "b"], "flag": [True]}, zero=["n"]
    )
    assert sorted(grid_df.collect()) == [("a", True, 3, 0.5), ("b", True, 0, None)]


@pytest.mark.parametrize("smooth", [False, True])
def test_state_probabilities_match_sequential_forward_backward(spark, smooth):
    rng = np.random.default_rng(0)
    hmm = HmmParams(
        normalize_last_axis(rng.random(3)),
        normalize_last_axis(rng.random((3, 3)) + 50 * np.eye(3)),
        normalize_last_axis(rng.random((3, 4))),
    )
    rows = [(*row[:3], int(rng.integers(4))) for row in events()] + [
        (10, 0, seq, seq % 4) for seq in range(3000)
    ]
    expected = []
    for run_rows in group_by_run(rows):
        likelihoods = [hmm.emission[:, row[3]] for row in run_rows]
        forward = [normalize_last_axis(hmm.initial * likelihoods[0])]
        backward = [np.ones(3)]
        for forward_likelihood, backward_likelihood in zip(
            likelihoods[1:], likelihoods[:0:-1]
        ):
            forward.append(
                normalize_last_axis(forward[-1] @ hmm.transition * forward_likelihood)
            )
            backward.append(
                normalize_last_axis(
                    hmm.transition @ (backward_likelihood * backward[-1])
                )
            )
        expected.extend(
            normalize_last_axis(np.array(forward) * backward[::-1])
            if smooth
            else forward
        )
    observations_df = create_literal_df(spark, rows, SCHEMA).withColumnRenamed(
        "value", "symbol"
    )
    result_df = compute_state_probabilities(
        observations_df, hmm, ["a", "b", "c"], smooth
    )
    np.testing.assert_allclose(
        values(result_df, "a", "b", "c", by=["run_id", "t_us", "seq"]),
        expected,
        rtol=1e-9,
    )
