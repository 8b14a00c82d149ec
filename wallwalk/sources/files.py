"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import hashlib
import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Matches the output of Hadoop's FileStatus.toString().
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(.*?); isDirectory=(true|false)(?:; length=(\d+))?.*?; modification_time=(-?\d+)"
)


class FileInfo(NamedTuple):
    path: str
    length: int
    modified_ms: int


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or ``None`` if ``path`` does not resolve to a ``file:`` URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the names in ``folder`` that start with ``prefix``. Return an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    names = (
        path.rpartition("/")[2]
        for path in _java_array_to_string(spark, paths).split("\n")
    )
    return [name for name in names if name.startswith(prefix)]


def find_files(spark: SparkSession, folder: str, pattern: str) -> Iterator[FileInfo]:
    """Recursively yield files whose names match the glob ``pattern``, skipping ``.*`` and ``_*`` subdirectories."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/*")
    entries = _FILE_STATUS_PATTERN.findall(
        _java_array_to_string(spark, file_system.globStatus(hadoop_path))
    )
    for path, is_directory, length, modified_ms in entries:
        if is_directory == "false" and fnmatchcase(path.rpartition("/")[2], pattern):
            yield FileInfo(path, int(length), int(modified_ms))
    if any(is_directory == "true" for _, is_directory, *_ in entries):
        yield from find_files(spark, f"{folder}/[^._]*", pattern)


def _java_array_to_string(spark: SparkSession, array: JavaObject) -> str:
    """Join a Java array into one newline-separated string in the JVM, avoiding several Py4J calls per element."""
    return getattr(spark._jvm, "scala.Predef").genericWrapArray(array).mkString("\n")


def compute_fingerprint(
    spark: SparkSession, paths: list[str], *settings: object
) -> str:
    """Hash ``settings`` together with the path, size and modification time of every file under ``paths``."""
    listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    file_stats = listing.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return hashlib.sha256(repr((tuple(file_stats), settings)).encode()).hexdigest()[:16]


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def set_modification_time(spark: SparkSession, path: str, epoch_s: int) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.setTimes(hadoop_path, epoch_s * 1000, -1)
    if file_system.getFileStatus(hadoop_path).getModificationTime() != epoch_s * 1000:
        raise OSError(f"the file system of {path} cannot set modification times")
