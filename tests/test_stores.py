"""Tests for stores under out-of-order batches, replayed batches and failed commits."""

from contextlib import contextmanager

import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    ir,
    telemetry_row,
    count_scanned_rows,
    run,
    table,
    values,
)
from wallwalk.operators.grid import create_literal_df
from wallwalk.sources import files
from wallwalk.sources.run_logs import HEADER
from wallwalk.sources.versions import get_current_folder, publish, read_published
from wallwalk.stores.appended import AppendOnlyTable
from wallwalk.stores.counts import CountStore
from wallwalk.stores.edits import TunedCellStore
from wallwalk.stores.keyed import KeyedTable
from wallwalk.stores.records import RecordStore
from wallwalk.stores.robots import RobotStore
from wallwalk.stores.status import StatusStore
from wallwalk.stores.uploads import UploadStore


@contextmanager
def stopped_before_commit():
    """Simulate a failure after the next version's data is written but before its commit marker is created."""

    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_empty", raise_interrupted)
        yield


def merge_with_failure_and_replay(
    spark, store, table_name: str, rows: list[dict]
) -> None:
    """Merge rows in three interleaved batches, with one failed commit and one replayed batch."""
    first, second, third = (
        table(spark, table_name, rows[start::3]) for start in range(3)
    )
    store.merge(first)
    with stopped_before_commit():
        store.merge(second)
    for batch in (second, third, first):
        store.merge(batch)


def test_failed_publish_keeps_previous_version_current(spark, out):
    with pytest.raises(FileNotFoundError):
        get_current_folder(spark, out)
    publish(spark.range(1), out, "numbers")
    with stopped_before_commit():
        publish(spark.range(2), out, "numbers")
    assert read_published(spark, out, "numbers").count() == 1
    publish(spark.range(3), out, "numbers")
    assert read_published(spark, out, "numbers").count() == 3


def test_keyed_table_preserves_upserts_after_compaction(spark, out):
    keyed_table = KeyedTable(
        spark, out, "rows", "key int, value int", ("key",), max_versions=2
    )
    assert keyed_table.read().count() == 0
    for rows in ([(1, 1), (2, 1)], [(2, None)], [(3, 3)], [(1, 4)]):
        keyed_table.upsert(create_literal_df(spark, rows, keyed_table.schema))
    assert sorted(keyed_table.read().collect()) == [(1, 4), (2, None), (3, 3)]
    assert [version.number for version in keyed_table.live_versions()] == [4, 3]


def test_upload_store_is_independent_of_batching(spark, odd_tables, odd_dir, out):
    store = UploadStore(spark, out, max_versions=2)
    merge_with_failure_and_replay(spark, store, "log_files", odd_tables["log_files"])
    assert_matches_sql(store.telemetry(), "merge_log_uploads", odd_dir)
    store.compact()
    assert_matches_sql(
        read_published(spark, out, "telemetry"), "merge_log_uploads", odd_dir
    )
    assert_matches_sql(store.ledger(), "stream_log_uploads", odd_dir)
    rejected = store.ledger().filter("state = 'refused'")
    assert_same_rows(
        store.quarantine().select("file_id", "verdict"),
        rejected.select("file_id", "verdict"),
    )


def test_tuned_cell_store_is_independent_of_batching(spark, odd_tables, odd_dir, out):
    store = TunedCellStore(spark, out, max_versions=2)
    merge_with_failure_and_replay(spark, store, "cpt_edits", odd_tables["cpt_edits"])
    assert_matches_sql(store.cells(), "merge_cpt_edits", odd_dir)


def test_status_store_is_independent_of_batching(spark, odd_tables, odd_dir, out):
    store = StatusStore(spark, out)
    merge_with_failure_and_replay(spark, store, "telemetry", odd_tables["telemetry"])
    assert_matches_sql(store.status(), "stream_run_status", odd_dir)


def test_record_store_deduplicates_after_partial_batch(spark, odd_tables, odd_dir, out):
    store = RecordStore(spark, out)
    rows = odd_tables["readings"]
    store.merge(table(spark, "readings", rows[::2]))
    store.merge(table(spark, "readings", rows))
    assert_matches_sql(store.daily_counts(), "stream_ingest_readings", odd_dir)
    input_df = table(spark, "readings", rows)
    assert store.landed().select(input_df.columns).subtract(input_df).isEmpty()


def test_late_row_updates_counts_only_for_its_run(spark, out):
    first, late, third = run(
        [telemetry_row(0), telemetry_row(1, bumps=1), telemetry_row(2, bumps=2)]
    )
    store = CountStore(spark, out)
    store.merge(
        table(spark, "telemetry", [first, third, *run([telemetry_row(0)], run_id=2)]),
        "march",
    )
    with stopped_before_commit():
        store.merge(table(spark, "telemetry", [late]), "april")
    for batch_id in ("april", "april", "march"):
        store.merge(table(spark, "telemetry", [late, first]), batch_id)

    bump_counts = store.models().filter("cpt = 'bumps' AND n > 0")
    expected = [
        ("april", "0", 2),
        ("april", "1", 2),
        ("march", "0", 2),
        ("march", "2", 1),
    ]
    assert (
        values(bump_counts, "batch", "outcome", "n", by=["batch", "outcome"])
        == expected
    )
    assert values(read_published(spark, out, "run_counts"), "run_id", by="run_id") == [
        1
    ]


def test_merge_scans_only_stored_rows_near_batch_time_range(spark, tmp_path):
    counts = CountStore(spark, str(tmp_path / "counts"))
    records = RecordStore(spark, str(tmp_path / "landed"))
    rows = run(telemetry_row(t) | ir(t, 0) for t in range(0, 1200, 10))
    for batch_id in range(8):
        batch = rows[15 * batch_id :][:15]
        period_rows = 15 * (batch_id % 2)
        telemetry, readings = table(spark, "telemetry", batch), table(
            spark, "readings", batch
        )
        assert (
            period_rows
            <= count_scanned_rows(
                spark, "counts/rows", lambda: counts.merge(telemetry, str(batch_id))
            )
            <= 3 * period_rows
        )
        assert (
            count_scanned_rows(spark, "landed", lambda: records.merge(readings))
            == period_rows
        )
    assert (
        counts.models().filter("batch = '7' AND cpt = 'prior'").first().total
        == records.landed().count()
        == 120
    )


def test_append_only_table_is_idempotent_and_compacts_versions(spark, out):
    numbers = AppendOnlyTable(spark, out, "numbers", "id bigint", fan_in=3)
    for batch_id in range(11):
        if batch_id == 8:
            with stopped_before_commit():
                numbers.append(spark.range(batch_id, batch_id + 1), batch_id)
        for _ in range(2):
            numbers.append(
                spark.range(batch_id, batch_id + 1), batch_id, mark=-batch_id
            )
    assert values(numbers.read(), "id", by="id") == list(range(11))
    assert (len(numbers.live_versions()), numbers.mark()) == (3, -10)


def test_auto_compaction_drops_superseded_uploads(spark, out):
    store = UploadStore(spark, out, max_versions=2)
    for file_id in range(3):
        upload = {"file_id": file_id, "run_id": 1, "content": f"{HEADER}\n0,{file_id}"}
        store.merge(table(spark, "log_files", [upload]))
    assert values(store.telemetry(), "bumps") == [2]
    assert (
        count_scanned_rows(spark, "/telemetry", store.telemetry().collect)
        == len(store.live_versions())
        == 1
    )


def test_recalibration_leaves_other_robots_unchanged(spark, out):
    robots = table(
        spark,
        "robots",
        [
            {"robot_id": robot_id, "nickname": "Pip", "cal_a": 1.0}
            for robot_id in (1, 2, 3)
        ],
    )
    store = RobotStore(spark, out)
    for fit in [(1, 10, -1), (2, 20, -2)]:
        store.recalibrate(
            robots,
            create_literal_df(
                spark, [fit], "robot_id bigint, cal_a double, cal_b double"
            ),
        )
    assert sorted(store.robots().collect()) == [
        (1, "Pip", 10, -1),
        (2, "Pip", 20, -2),
        (3, "Pip", 1, None),
    ]
