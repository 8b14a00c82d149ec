"""Replay a recorded table as a feed, to reproduce what a streaming job would have reported at the time."""

import math
import time

from pyspark.sql import DataFrame, SparkSession

from wallwalk.session import task_count
from wallwalk.settings import Intake
from wallwalk.sources import files
from wallwalk.sources.tables import read_table, table_path
from wallwalk.sources.versions import get_current_version, new_version
from wallwalk.streaming.feed import Feed, get_max_batch_bytes

MIN_BATCHES = 2

# Keeps the data files older than the end-of-stream marker, even if the storage system's clock is skewed.
_BACKDATING_S = 3600

# The IDs break ties, so rows with the same arrival time (e.g. from a bulk upload) are spread over several files.
_ARRIVAL_ORDER_COLUMNS = {
    "readings": ("received_at", "run_id", "seq"),
    "telemetry": ("received_at", "run_id", "seq"),
    "log_files": ("uploaded_at", "file_id"),
}


def prepare_replay_feed(
    spark: SparkSession,
    data_dir: str,
    table: str,
    root: str,
    ingest_config: Intake,
    fingerprint: str,
) -> tuple[Feed, str]:
    """Return a closed feed of all the table's rows, unmodified, and the replay's version folder under ``root``.

    A replay resumes if the ``fingerprint`` of its input and settings is unchanged. Otherwise it restarts in a new
    version. Each micro-batch reads one file per task.
    """
    num_tasks = task_count(spark)
    version = get_current_version(spark, root)
    if not version or version.label != fingerprint:
        size_bytes = files.size_in_bytes(spark, table_path(data_dir, table))
        num_batches = max(
            MIN_BATCHES,
            math.ceil(size_bytes / get_max_batch_bytes(spark, ingest_config)),
        )
        with new_version(spark, root, fingerprint) as version:
            feed = Feed(spark, f"{version.folder}/feed", table)
            # Leave room in the last micro-batch for the end-of-stream marker file.
            _write_in_arrival_order(
                read_table(spark, data_dir, table), feed, num_batches * num_tasks - 1
            )
            feed.close()
    return (
        Feed(
            spark,
            f"{version.folder}/feed",
            table,
            ingest_config,
            files_per_trigger=num_tasks,
        ),
        version.folder,
    )


def _write_in_arrival_order(df: DataFrame, feed: Feed, num_files: int) -> None:
    sort_columns = _ARRIVAL_ORDER_COLUMNS[feed.table]
    df.repartitionByRange(num_files, *sort_columns).sortWithinPartitions(
        *sort_columns
    ).write.parquet(feed.folder)

    # The file source reads files in modification time order, but write tasks finish in any order.
    part_files = sorted(
        files.list_names(feed.spark, feed.folder, "part-"),
        key=lambda name: int(name.split("-")[1]),
    )
    first_mtime_s = int(time.time()) - _BACKDATING_S - len(part_files)
    for index, name in enumerate(part_files):
        files.set_modification_time(
            feed.spark, f"{feed.folder}/{name}", first_mtime_s + index
        )
