"""Tests for streaming jobs across multiple micro-batches, failures and restarts."""

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    bump,
    ir,
    telemetry_row,
    run,
    collect_seconds,
    table,
    values,
    write_tables,
)
from wallwalk.operators.detection import find_ir_doors
from wallwalk.operators.slices import INT64_MIN
from wallwalk.plans.learning import learn_cpts
from wallwalk.plans.streams import (
    stream_belief,
    stream_collision_bursts,
    stream_front_samples,
)
from wallwalk.settings import Detector, Intake
from wallwalk.sources.run_logs import HEADER
from wallwalk.sources.tables import read_table
from wallwalk.sources.versions import get_current_folder
from wallwalk.streaming import doors, learning, missions, windows
from wallwalk.streaming.feed import Feed
from wallwalk.streaming.sinks import get_dead_letter_table

JOBS = {
    "stream_detect_doors": ("readings", doors.live_ir_doors),
    "stream_collect_telemetry": ("readings", doors.live_collector),
    "stream_collision_doors": ("readings", doors.live_collision_doors),
    "stream_front_samples": ("readings", doors.live_front_samples),
    "stream_door_passed_ago": ("telemetry", doors.live_doors_passed),
    "stream_collision_bursts": ("readings", windows.live_bursts),
    "stream_corridor_activity": ("readings", windows.live_corridor_activity),
    "stream_run_legs": ("readings", missions.live_legs),
    "stream_two_leg_control": ("readings", missions.live_control_trace),
    "stream_learn_cpts": ("telemetry", learning.live_learner),
    "stream_belief": ("telemetry", learning.live_beliefs),
}


def create_feed(spark, folder: Path, name: str) -> Feed:
    (folder / "feed").mkdir()
    return Feed(spark, str(folder / "feed"), name, files_per_trigger=1)


def write_feed_batch(feed: Feed, rows: list[dict]) -> None:
    """Write the rows to the feed as a single Parquet file, which is read as one micro-batch."""
    file_index = len(os.listdir(feed.folder))
    path = f"{feed.folder}/{file_index}.parquet"
    pq.write_table(arrow_table(feed.table, rows), path)
    mtime = os.path.getmtime(path) - 1000 + file_index
    os.utime(path, (mtime, mtime))


def delete_last_commits(output_dir: Path) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    for commits_dir in output_dir.glob("checkpoint/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_with_a_crash(
    spark, name: str, odd_tables: dict, odd_dir: str, folder: Path
) -> None:
    source, job = JOBS[name]
    feed = create_feed(spark, folder, source)
    out = folder / "out"
    job_args = []
    if job is windows.live_corridor_activity:
        job_args = [read_table(spark, odd_dir, "runs")]
    elif job is learning.live_beliefs:
        job_args = [learn_cpts(spark, odd_dir)]

    rows = sorted(odd_tables[source], key=lambda row: row["received_at"])
    batch_size = len(rows) // 6 + 1
    for start in range(0, len(rows), batch_size):
        write_feed_batch(feed, rows[start : start + batch_size])
        if start == 2 * batch_size:
            assert not job(feed, str(out), *job_args).catch_up(partitions=2).isEmpty()
            delete_last_commits(out)
    feed.close()
    assert_matches_sql(job(feed, str(out), *job_args).catch_up(), name, odd_dir)
    assert get_dead_letter_table(feed, str(out)).read().count() == sum(
        row["delay"] > 60 for row in rows
    )


@pytest.fixture(scope="module")
def crashed_runs(request, spark, odd_tables, odd_dir, tmp_path_factory):
    """Run the selected jobs concurrently, since each spends most of its time waiting on checkpoints."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "crashed_runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                run_with_a_crash,
                spark,
                name,
                odd_tables,
                odd_dir,
                tmp_path_factory.mktemp(name),
            )
            for name in names
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_crash_without_lost_or_duplicate_rows(crashed_runs, name):
    crashed_runs[name].result()


def test_door_is_emitted_only_after_watermark_passes(spark, tmp_path, out):
    feed = create_feed(spark, tmp_path, "readings")
    first, delayed, on_time, much_later = run(
        [ir(0, 0), ir(1, 50, delay=60), ir(2, 100), ir(9000, 200)]
    )
    write_feed_batch(feed, [first, on_time, *run([ir(61, 0)], run_id=2)])
    assert doors.live_ir_doors(feed, out).catch_up().isEmpty()

    write_feed_batch(feed, [delayed, *run([{"t": 100, "kind": "battery"}], run_id=3)])
    assert collect_seconds(doors.live_ir_doors(feed, out).catch_up()) == [1]

    write_feed_batch(feed, [much_later, delayed])
    feed.close()
    assert values(doors.live_ir_doors(feed, out).catch_up(), "door_no", "t_us") == [
        (1, 1e6),
        (2, 9000e6),
    ]


def test_late_file_is_processed_within_out_of_order_tolerance(spark, tmp_path, out):
    feed = replace(
        create_feed(spark, tmp_path, "readings"), intake=Intake(disorder_s=300)
    )
    late, second, third = run([ir(5, 0), ir(200, 0), ir(300, 0)])
    for row in (second, third, late):
        write_feed_batch(feed, [row])
    feed.close()
    assert collect_seconds(doors.live_front_samples(feed, out).catch_up()) == [
        5,
        200,
        300,
    ]


@pytest.mark.parametrize("job", [doors.live_collision_doors, windows.live_bursts])
def test_late_file_records_are_processed_or_dead_lettered_intact(
    spark, tmp_path, out, job
):
    feed = create_feed(spark, tmp_path, "readings")
    too_late, just_in_time = run([bump(10), bump(940.001)], run_id=2)
    for rows in (
        run([bump(999)]),
        run([bump(1000)], run_id=3),
        [too_late, just_in_time],
    ):
        write_feed_batch(feed, rows)
    feed.close()
    assert values(job(feed, out).catch_up(), "run_id", by="run_id") == [1, 2, 3]
    assert get_dead_letter_table(feed, out).read().collect() == [
        (*table(spark, "readings", [too_late]).first(), "lagging")
    ]


def test_concurrent_runs_have_separate_typed_state_spread_across_partitions(
    spark, tmp_path, out
):
    feed = create_feed(spark, tmp_path, "readings")
    write_feed_batch(
        feed, [row for run_id in range(30) for row in run([bump(1), bump(100)], run_id)]
    )
    doors.live_collision_doors(feed, out).catch_up(partitions=3)
    state = spark.read.format("statestore").load(f"{out}/checkpoint")
    assert values(state, "key.run_id", "value.groupState.kept", by="key.run_id") == [
        (n, 1) for n in range(30)
    ]
    assert state.select("partition_id").distinct().count() == 3


def test_finished_run_is_logged_in_same_micro_batch(spark, tmp_path, out):
    feed = create_feed(spark, tmp_path, "readings")
    write_feed_batch(
        feed,
        run([ir(0, 0)], run_id=1, started_s=500) + run([ir(0, 0), ir(1, 7)], run_id=2),
    )
    assert collect_seconds(doors.live_collector(feed, out).catch_up(partitions=1)) == [
        0,
        0.5,
        1,
    ]
    assert [
        log.name for log in Path(out).glob("snapshots/version=1/logs/run_id=*")
    ] == ["run_id=2"]


def test_sequential_runs_are_scored_without_buffering_in_state(spark, tmp_path, out):
    """Run IDs increase with time, and the first ones are low enough to collide with the IDs of sentinel rows."""
    run_ids = range(INT64_MIN + 10, INT64_MIN + 210)
    log = [telemetry_row(t, bumps=t // 7) for t in range(50)]
    rows = [
        row
        for index, run_id in enumerate(run_ids)
        for row in run(log, run_id, started_s=200 * index)
    ]
    data_dir = write_tables(tmp_path / "data", {"telemetry": rows})
    feed = create_feed(spark, tmp_path, "telemetry")
    write_feed_batch(feed, rows)
    feed.close()
    assert_matches_sql(
        stream_belief(spark, data_dir, out, feed.folder), "stream_belief", data_dir
    )

    state = spark.read.format("statestore").load(f"{out}/checkpoint", batchId=0)
    assert values(state, "key.run_id", by="key.run_id") == list(run_ids)
    assert (
        0
        < state.filter("length(value.groupState.waiting) > 0").count()
        < len(run_ids) / 10
    )


def test_streaming_collector_writes_ticks_as_csv_logs(spark, tmp_path, out):
    feed = create_feed(spark, tmp_path, "readings")
    write_feed_batch(feed, run([bump(0), ir(0.5, 7)], run_id=4))
    feed.close()
    doors.live_collector(feed, out).catch_up()
    (log,) = Path(out).glob("snapshots/*/logs/run_id=4/*.csv")
    assert (
        log.read_text()
        == f"{HEADER}\n0.00,1,0,N/A,N/A,0.00,0.00,0.00\n0.50,1,0,7.00,7.00,0.00,0.00,0.00\n"
    )


def test_replay_uses_configured_batch_size_and_resets_when_input_changes(
    spark, tmp_path, out
):
    for times in ([5], [5, 10, 15, 20, 25, 30]):
        data_dir = write_tables(tmp_path, {"readings": run(ir(t, 0) for t in times)})
        config = Intake(
            batch_mb=Path(data_dir, "readings.parquet").stat().st_size
            / 2**20
            / 3
            * 0.99
        )
        assert (
            collect_seconds(stream_front_samples(spark, data_dir, out, intake=config))
            == times
        )
    assert (
        len(
            list(
                Path(get_current_folder(spark, out), "checkpoint", "sources", "0").glob(
                    "[0-9]"
                )
            )
        )
        == 4
    )


def test_idle_run_state_expires_after_ttl(spark, tmp_path, out):
    feed = replace(
        create_feed(spark, tmp_path, "readings"), intake=Intake(forget_after_s=500)
    )
    first, second = run([ir(5, 0), ir(5000, 0)])
    other_runs = [run([bump(t)], run_id=t) for t in (1000, 1001)]
    for rows in ([first, *run([ir(100, 0)], run_id=2)], *other_runs, [second]):
        write_feed_batch(feed, rows)
    feed.close()
    assert values(
        doors.live_front_samples(feed, out).catch_up().filter("run_id = 1"), "sample_no"
    ) == [1, 1]


def test_burst_window_closes_while_run_is_idle(spark, tmp_path, out):
    feed = create_feed(spark, tmp_path, "readings")
    first, delayed, last = run([bump(0), bump(7, delay=50), bump(14)])
    write_feed_batch(feed, [first, last])
    write_feed_batch(feed, [delayed, *run([ir(100, 0)], run_id=2)])
    assert stream_collision_bursts(
        spark, str(tmp_path), out, feed.folder
    ).collect() == [(1, 0, 14e6, 3, 22e6)]


def test_streaming_and_batch_detectors_match_with_custom_config(
    spark, odd_tables, tmp_path, out
):
    config = Detector(jump_threshold=-1, min_score=0.85, cooldown_s=1, quick_bumps_s=8)
    rows = [row for row in odd_tables["readings"] if row["delay"] <= 60]
    feed = create_feed(spark, tmp_path, "readings")
    write_feed_batch(feed, rows)
    feed.close()
    streaming_result = doors.live_ir_doors(feed, out, config).catch_up()
    assert_same_rows(
        streaming_result, find_ir_doors(table(spark, "readings", rows), config)
    )
