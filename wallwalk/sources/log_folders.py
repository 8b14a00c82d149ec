"""Read a folder of CSV logs into a DataFrame with one row per file."""

import re

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wallwalk.operators.joins import join_facts
from wallwalk.sources import files
from wallwalk.sources.lines import EXPORTED_PART_PATTERN, run_id_from_path

_LOG_FILE_GLOB = "*.[cC][sS][vV]"
# File names that Spark's readers skip as hidden or metadata files.
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.[^/]*|_[^/=]*)\Z")


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.csv`` files under ``folder`` into the ``log_files`` schema, plus a ``lines_before`` column.

    An overwritten file counts as a new upload. The part files of an exported run form one log: they share a
    ``file_id``, each gets the first part's header, and ``lines_before`` counts the records in the preceding parts.
    """
    visible_files = spark.read.load(
        str(folder),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=_LOG_FILE_GLOB,
    )
    is_part = F.col("_metadata.file_path").rlike(EXPORTED_PART_PATTERN)
    standalone_files = (
        visible_files.filter(~is_part)
        .select("path", "modificationTime", "content")
        .union(_read_skipped_files(spark, folder))
    )
    parts = _group_exported_parts(_decode_files(visible_files.filter(is_part)))
    logs = (
        _decode_files(standalone_files)
        .withColumn("lines_before", F.lit(0))
        .unionByName(parts)
    )
    return logs.select(
        F.xxhash64("path", "uploaded_at").alias("file_id"),
        run_id_from_path(F.col("path")).alias("run_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "uploaded_at",
        "content",
        "lines_before",
    )


def _decode_files(binary_files: DataFrame) -> DataFrame:
    content = F.make_valid_utf8(F.col("content").cast("string")).alias("content")
    return binary_files.select(
        "path", F.col("modificationTime").alias("uploaded_at"), content
    )


def _read_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the logs that Spark skips: empty files and those whose names start with a dot or an underscore."""
    skipped_files = [
        file
        for file in files.find_files(spark, folder, _LOG_FILE_GLOB)
        if not file.length or _HIDDEN_PATH_PATTERN.search(file.path)
    ]
    schema = pa.schema(
        {"path": pa.string(), "length": pa.int64(), "modified_ms": pa.int64()}
    )
    listing = spark.createDataFrame(
        pa.Table.from_pylist([file._asdict() for file in skipped_files], schema)
    )

    @F.arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        return pa.array(map(_read_file_bytes, paths.to_pylist()), pa.binary())

    return listing.select(
        "path", F.timestamp_millis("modified_ms"), read_contents("path")
    )


def _read_file_bytes(path: str) -> bytes | None:
    """Read a file's bytes. Return ``None`` if Arrow cannot access it, which marks the file as unreadable."""
    try:
        file_system, resolved_path = pyarrow.fs.FileSystem.from_uri(
            path.removeprefix("file:")
        )
        with file_system.open_input_stream(resolved_path, compression=None) as stream:
            return stream.read()
    except (OSError, pa.ArrowInvalid):
        return None


def _group_exported_parts(parts: DataFrame) -> DataFrame:
    """Give each exported part the path of its log's first part. Only metadata, not content, is shuffled by log."""
    part_number = F.regexp_extract("path", EXPORTED_PART_PATTERN, 2).cast("bigint")
    log_window = Window.partitionBy(F.regexp_replace("path", "/[^/]*$", "")).orderBy(
        part_number
    )
    part_metadata = parts.select(
        "path",
        "uploaded_at",
        F.substring_index("content", "\n", 1).alias("header"),
        F.regexp_count("content", F.lit("[^\r\n]+")).alias("lines"),
    )
    part_offsets = part_metadata.select(
        "path",
        F.first(F.struct("path", "uploaded_at", "header"))
        .over(log_window)
        .alias("first"),
        (F.sum("lines").over(log_window) - F.col("lines") - 1).alias("lines_before"),
    )
    header = F.when(F.col("lines_before") >= 0, F.col("first.header"))
    return join_facts(parts, part_offsets, "path").select(
        "first.path",
        "first.uploaded_at",
        F.concat_ws("\n", header, "content").alias("content"),
        F.greatest("lines_before", F.lit(0)).alias("lines_before"),
    )
