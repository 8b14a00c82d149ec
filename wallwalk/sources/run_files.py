"""Read and write small per-run files for a very large number of runs.

Spark's partitioned writer commits files one by one on the driver, and on a mounted file system it may spawn several
processes per file. On such mounts, tasks write the files directly and Spark commits a manifest, ``_index``, which
readers use to distribute the files without a directory listing. Other storage uses Spark's own writer and readers.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wallwalk.session import task_count
from wallwalk.sources import files

INDEX_DIR = "_index"

_INDEX_SCHEMA = "run_id bigint, part bigint, lines bigint"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LINES_ARROW_SCHEMA = pa.schema(
    {"run_id": pa.int64(), "line_no": pa.int64(), "line": pa.string()}
)
_LINES_PER_BATCH = 10_000


def write_run_files(lines: DataFrame, folder: str) -> None:
    """Write each ``line`` under ``run_id=N`` in a new folder, with one part file per run and Spark partition.

    Within a partition, each run's lines must be contiguous and sorted.
    """
    local_path = files.mounted_path(lines.sparkSession, folder)
    if not local_path:
        lines.write.partitionBy("run_id").csv(folder, sep="\t", lineSep="\n")
    elif files.exists(lines.sparkSession, folder):
        raise FileExistsError(f"{folder} already exists")
    else:
        lines.mapInArrow(
            partial(_write_parts, folder=local_path), _INDEX_SCHEMA
        ).write.parquet(f"{folder}/{INDEX_DIR}")


def is_indexed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder is mounted and has an index, as :func:`read_run_files` requires."""
    return bool(
        files.mounted_path(spark, folder)
        and files.list_names(spark, f"{folder}/{INDEX_DIR}", "part-")
    )


def read_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line`` of an indexed folder with its ``run_id`` and a zero-based ``line_no`` across the run's parts."""
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/{INDEX_DIR}/part-*")
    line_offset = F.sum("lines").over(
        Window.partitionBy("run_id").orderBy("part")
    ) - F.col("lines")
    parts = index.select("run_id", "part", line_offset.alias("before")).repartition(
        task_count(spark), "run_id", "part"
    )
    read_partition = partial(_read_parts, folder=files.mounted_path(spark, folder))
    return parts.mapInArrow(
        read_partition, "run_id bigint, line_no bigint, line string"
    )


def _part_path(folder: str, run_id: int | None, part: int) -> Path:
    return Path(
        folder,
        f"run_id={_NULL_PARTITION if run_id is None else run_id}",
        f"part-{part:05d}-log.csv",
    )


def _write_parts(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write part files and yield their index rows. Atomic renames to deterministic paths make retries idempotent."""
    task, index_rows = TaskContext.get(), []
    for run_id, chunks in groupby(_concat_lines_by_run(batches), itemgetter(0)):
        path = _part_path(folder, run_id, task.partitionId())
        line_count = 0
        path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = path.with_name(f".attempt-{task.taskAttemptId()}")
        with temp_path.open("wb") as file:
            for _, text, count in chunks:
                file.write(f"{text}\n".encode())
                line_count += count
        temp_path.replace(path)
        index_rows.append((run_id, task.partitionId(), line_count))
    if index_rows:
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*index_rows)],
            ["run_id", "part", "lines"],
        )


def _concat_lines_by_run(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int | None, str, int]]:
    """Yield the run ID, concatenated lines and line count for each run in each batch."""
    for batch in filter(len, batches):
        runs = pc.run_end_encode(batch["run_id"])
        lines = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["line"].cast(pa.string())
        )
        columns = runs.values, pc.binary_join(lines, "\n"), lines.value_lengths()
        yield from zip(*(column.to_pylist() for column in columns))


def _read_parts(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read part files into Arrow batches, combining small files and streaming large ones in chunks."""
    run_ids, line_numbers, lines = [], [], []
    for part in (row for batch in batches for row in batch.to_pylist()):
        line_offset = part["before"]
        with _part_path(folder, part["run_id"], part["part"]).open("rb") as file:
            while chunk := [
                line.removesuffix(b"\n") for line in islice(file, _LINES_PER_BATCH)
            ]:
                run_ids += [part["run_id"]] * len(chunk)
                line_numbers += range(line_offset, line_offset + len(chunk))
                lines += chunk
                line_offset += len(chunk)
                if len(lines) >= _LINES_PER_BATCH:
                    yield pa.record_batch(
                        [run_ids, line_numbers, lines], schema=_LINES_ARROW_SCHEMA
                    )
                    run_ids, line_numbers, lines = [], [], []
    if lines:
        yield pa.record_batch(
            [run_ids, line_numbers, lines], schema=_LINES_ARROW_SCHEMA
        )
