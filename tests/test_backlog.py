"""Tests that a run's records are released deduplicated and in order, whether buffered in memory or spilled to disk."""

from contextlib import closing

import numpy as np
import pytest

from wallwalk.streaming.backlog import SpillableRecordBuffer

RECORD_DTYPE = np.dtype([("made_us", "<i8"), ("t_us", "<i8"), ("seq", "<i8")])


@pytest.mark.parametrize("step", [7, 300, 2000, 20_000])
@pytest.mark.parametrize("horizon_us", [-500, 250, 500])
def test_releases_due_records_once_in_order_and_buffers_the_rest(
    step, horizon_us, tmp_path, monkeypatch
):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", f"{tmp_path},{tmp_path}/another")
    rng = np.random.default_rng(step)
    times = np.append(rng.integers(-500, 500, 3000), np.full(700, 100))
    unique_records = np.array(
        [(time, time, seq) for seq, time in enumerate(times)], RECORD_DTYPE
    )
    initial_records, *input_batches = np.array_split(
        rng.permutation(np.concatenate([unique_records, unique_records[::3]])), 60
    )

    with closing(SpillableRecordBuffer(initial_records, step)) as buffer:
        for batch in input_batches:
            buffer.add(batch)
        released_batches = list(buffer.release(horizon_us))
        pending_records = buffer.held()

    is_due = unique_records["made_us"] < horizon_us
    assert [
        record for batch in released_batches for record in batch.tolist()
    ] == sorted(unique_records[is_due].tolist())
    assert all(
        batch["t_us"][-1] < next_batch["t_us"][0]
        for batch, next_batch in zip(released_batches, released_batches[1:])
    )
    assert set(pending_records.tolist()) == set(unique_records[~is_due].tolist())
    assert not list(tmp_path.iterdir())
