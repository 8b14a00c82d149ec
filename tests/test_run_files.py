"""Tests for per-run log files that executor tasks write and read directly."""

from pathlib import Path

import pytest

from tests.helpers import assert_same_rows, telemetry_row, run, table
from wallwalk.session import overridden
from wallwalk.sources import files
from wallwalk.sources.run_files import INDEX_DIR
from wallwalk.sources.run_logs import read_run_log_lines, read_run_logs, write_run_logs


@pytest.fixture(scope="module")
def telemetry(spark):
    long_run = run(
        [telemetry_row(step * 3600, bumps=step, doors=None) for step in range(200)],
        run_id=-1,
    )
    short_runs = [
        row
        for run_id in range(5)
        for row in run(
            [telemetry_row(0, bumps=None), telemetry_row(1, ir=None)], run_id
        )
    ]
    return table(spark, "telemetry", long_run + short_runs * 2)


@pytest.fixture(scope="module")
def by_tasks(spark, telemetry, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("mounted") / "run logs")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        write_run_logs(telemetry, f"file://{folder}")
    return folder


@pytest.fixture(scope="module")
def by_spark(telemetry, tmp_path_factory) -> str:
    """Write the same logs with Spark's writer, simulating storage that is not mounted locally."""
    folder = str(tmp_path_factory.mktemp("store") / "logs")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "mounted_path", lambda *_: None)
        write_run_logs(telemetry, folder)
    return folder


def read_log_texts(folder: str) -> dict[str, str]:
    run_dirs = Path(folder).glob("run_id=*")
    return {
        run_dir.name: "".join(
            part_file.read_text() for part_file in sorted(run_dir.glob("*.csv"))
        )
        for run_dir in run_dirs
    }


def test_direct_writes_match_spark_writer_without_extra_files(
    spark, by_tasks, by_spark
):
    assert len(read_log_texts(by_tasks)) == 6 and read_log_texts(
        by_tasks
    ) == read_log_texts(by_spark)
    assert spark.read.parquet(f"{by_tasks}/{INDEX_DIR}/part-*").count() == len(
        list(Path(by_tasks).glob("run_id=*/*"))
    )


def test_write_run_logs_does_not_overwrite_existing_logs(telemetry, by_tasks):
    with pytest.raises(FileExistsError):
        write_run_logs(telemetry, by_tasks)


def test_read_run_logs_uses_index_instead_of_listing_files(spark, by_tasks, by_spark):
    logs_df = read_run_logs(spark, by_tasks)
    assert {Path(file).parent.name for file in logs_df.inputFiles()} == {INDEX_DIR}
    assert logs_df.count() == 210
    assert_same_rows(logs_df, read_run_logs(spark, by_spark))


def test_lines_are_numbered_across_part_files_using_only_the_index(
    spark, by_tasks, by_spark
):
    lines_df = read_run_log_lines(spark, by_tasks)
    assert {Path(file).parent.name for file in lines_df.inputFiles()} == {INDEX_DIR}
    assert len(list(Path(by_tasks, "run_id=-1").iterdir())) > 1
    assert_same_rows(lines_df, read_run_log_lines(spark, by_spark))
