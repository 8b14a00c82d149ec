"""Tests for streaming jobs on a micro-batch containing a very large number of records from one run."""

import math
import tracemalloc
from collections.abc import Iterator
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from wallwalk import settings
from wallwalk.streaming import doors, feed, learning, missions
from wallwalk.streaming.ordered import Tracker, _RunStateUpdater

pytestmark = pytest.mark.usefixtures("spark")

SEQ = np.arange(400_000)
COUNTERS = {
    "distance": SEQ / 7,
    "ir": SEQ / 9,
    "has_bumps": SEQ >= 0,
    "bumps": SEQ // 50,
    "has_doors": SEQ >= 0,
    "doors": SEQ // 90,
}


def generate_long_run(fields: dict[str, np.ndarray]) -> np.ndarray:
    """Generate three records per timestamp, then add duplicates and shuffle them."""
    t_us = SEQ // 3 * 100_000
    columns = {"made_us": 10**15 + t_us, "seq": SEQ, "t_us": t_us, **fields}
    records = np.empty(
        len(SEQ), [(name, column.dtype) for name, column in columns.items()]
    )
    for name, column in columns.items():
        records[name] = column
    return records[
        np.random.default_rng(1).permutation(np.concatenate([SEQ, SEQ[::50]]))
    ]


def run_stateful_update(
    records: np.ndarray, tracker_cls: type[Tracker], config: object, **options: int
) -> Iterator[pd.DataFrame]:
    field_names = (
        StructType.fromDDL(ddl).names
        for ddl in (tracker_cls.MEMORY, f"run_id bigint, {tracker_cls.OUTPUT}")
    )
    updater = _RunStateUpdater(
        records.dtype, tracker_cls, config, *field_names, 60_000, math.inf, **options
    )
    batches = (
        pd.DataFrame(chunk).assign(received_us=chunk["made_us"])
        for chunk in np.array_split(records, 40)
    )
    return updater((1,), batches, Mock(exists=False, getCurrentWatermarkMs=lambda: 0))


def assert_chunked_processing(
    records: np.ndarray, tracker_cls: type[Tracker], config: object = None
) -> None:
    """Assert that chunked processing peaks below twice the input size in memory and matches single-chunk output."""
    tracemalloc.start()
    try:
        row_count = sum(map(len, run_stateful_update(records, tracker_cls, config)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert row_count and peak_bytes < 2 * records.nbytes
    chunked = run_stateful_update(records, tracker_cls, config)
    unchunked = run_stateful_update(
        records, tracker_cls, config, step=10 * len(records)
    )
    pd.testing.assert_frame_equal(
        *(pd.concat(batches, ignore_index=True) for batches in (chunked, unchunked)),
        rtol=1e-9,
    )


def test_counter_tracker_processes_long_run_in_chunks():
    assert_chunked_processing(
        generate_long_run(COUNTERS), learning._PreviousCountersTracker
    )


def test_leg_tracker_emits_each_leg_once_across_chunks():
    assert_chunked_processing(
        generate_long_run({"is_collision": SEQ % 70_000 == 9}),
        missions._LegTracker,
        settings.Mission(),
    )


def test_door_tracker_processes_long_run_in_chunks():
    fields = {
        "is_reading": SEQ % 97 > 0,
        "ir": SEQ * SEQ % 41,
        "is_bump": SEQ % 97 == 0,
    }
    assert_chunked_processing(
        generate_long_run(fields), doors._IrDoorTracker, settings.Detector()
    )


def test_max_batch_size_is_configurable_and_does_not_scale_with_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(feed, "task_count", lambda _: 200)
    assert feed.get_max_batch_bytes(spark, settings.Intake()) == 256 * 2**20
    assert feed.get_max_batch_bytes(spark, settings.Intake(batch_mb=1024)) == 2**30


def test_control_tracker_preserves_reading_pairs_and_integral_across_chunks():
    fields = {"is_collision": SEQ % 70_000 == 9, "is_press": SEQ % 45_001 == 45_000}
    fields |= {side: np.where(SEQ % 11, SEQ % 1999, np.nan) for side in missions.SIDES}
    assert_chunked_processing(
        generate_long_run(fields),
        missions._ControlTickTracker,
        (settings.Mission(), settings.PidControl()),
    )


def test_counter_tracker_forward_fills_bumps_across_chunks():
    assert_chunked_processing(
        generate_long_run(COUNTERS | {"has_bumps": SEQ % 100_000 < 30_000}),
        learning._PreviousCountersTracker,
    )


def generate_repeated_batches(
    records: np.ndarray, repetitions: int
) -> Iterator[pd.DataFrame]:
    """Yield time-shifted copies of the records as one run, latest copy first, in batches of Spark's default Arrow size."""
    period_us = int(records["t_us"].max()) + 100_000
    for repetition in reversed(range(repetitions)):
        for start in range(0, len(records), 10_000):
            batch = pd.DataFrame(records[start : start + 10_000])
            batch[["made_us", "t_us", "seq"]] += [
                repetition * period_us,
                repetition * period_us,
                repetition * len(SEQ),
            ]
            yield batch.assign(received_us=batch["made_us"])


def measure_rows_and_peak_memory(
    records: np.ndarray,
    repetitions: int,
    tracker_cls: type[Tracker],
    config: object = None,
) -> tuple[int, int]:
    field_names = (
        StructType.fromDDL(ddl).names
        for ddl in (tracker_cls.MEMORY, f"run_id bigint, {tracker_cls.OUTPUT}")
    )
    updater = _RunStateUpdater(
        records.dtype, tracker_cls, config, *field_names, 60_000, math.inf
    )
    output_batches = updater(
        (1,),
        generate_repeated_batches(records, repetitions),
        Mock(exists=False, getCurrentWatermarkMs=lambda: 0),
    )
    tracemalloc.start()
    try:
        return sum(map(len, output_batches)), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_control_tracker_memory_does_not_grow_with_run_length():
    fields = {
        "is_collision": SEQ < 0,
        "is_press": SEQ < 0,
        **dict.fromkeys(missions.SIDES, SEQ % 1999 / 1),
    }
    records = generate_long_run(fields)
    config = (settings.Mission(), settings.PidControl())
    (base_ticks, base_peak), (scaled_ticks, scaled_peak) = (
        measure_rows_and_peak_memory(records, n, missions._ControlTickTracker, config)
        for n in (1, 4)
    )
    assert scaled_ticks == base_ticks + 3 * len(SEQ) // 2
    assert scaled_peak < 1.2 * base_peak


def test_counter_tracker_memory_does_not_grow_with_run_length():
    records = generate_long_run(COUNTERS)
    (base_rows, base_peak), (scaled_rows, scaled_peak) = (
        measure_rows_and_peak_memory(records, n, learning._PreviousCountersTracker)
        for n in (1, 4)
    )
    assert scaled_rows == base_rows + 3 * len(SEQ)
    assert scaled_peak < 1.2 * base_peak
