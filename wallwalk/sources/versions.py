"""Versioned job outputs with atomic commits.

Each write goes to a new ``version=N`` folder under the output root and is committed by creating a marker file.
Readers use the latest committed version, so they never see partial results, and a failed rerun leaves the
previous version current. Versions are never deleted. Concurrent writers to the same root are not supported.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wallwalk.sources import files

_FOLDER_PREFIX = "version="
_MARKER_PREFIX = "_COMPLETE."


class Version(NamedTuple):
    number: int
    folder: str
    label: str


def _list_version_numbers(spark: SparkSession, root: str) -> list[int]:
    return sorted(
        int(name.removeprefix(_FOLDER_PREFIX))
        for name in files.list_names(spark, root, _FOLDER_PREFIX)
    )


def get_version(spark: SparkSession, root: str, number: int) -> Version | None:
    """Return the version with this number, or ``None`` if it has not been committed."""
    folder = f"{root}/{_FOLDER_PREFIX}{number}"
    markers = files.list_names(spark, folder, _MARKER_PREFIX)
    return (
        Version(number, folder, markers[0].removeprefix(_MARKER_PREFIX))
        if markers
        else None
    )


def iter_versions_newest_first(spark: SparkSession, root: str) -> Iterator[Version]:
    """Iterate over the committed versions under ``root``, newest first, checking each folder lazily."""
    return filter(
        None,
        (
            get_version(spark, root, number)
            for number in reversed(_list_version_numbers(spark, root))
        ),
    )


def list_versions_from_base(
    spark: SparkSession, root: str, is_base: Callable[[Version], bool]
) -> list[Version]:
    """Return the latest base version and all later versions, newest first."""
    versions = []
    for version in iter_versions_newest_first(spark, root):
        versions.append(version)
        if is_base(version):
            break
    return versions


def get_current_version(spark: SparkSession, root: str) -> Version | None:
    return next(iter_versions_newest_first(spark, root), None)


def get_current_folder(spark: SparkSession, root: str) -> str:
    """Return the folder of the latest committed version."""
    version = get_current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return version.folder


@contextmanager
def new_version(
    spark: SparkSession, root: str, label: str = "all"
) -> Iterator[Version]:
    """Yield a new version to write to, and commit it if the block exits without an exception."""
    number = max(_list_version_numbers(spark, root), default=0) + 1
    version = Version(number, f"{root}/{_FOLDER_PREFIX}{number}", label)
    yield version
    files.create_empty(spark, f"{version.folder}/{_MARKER_PREFIX}{label}")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a path that must not exist yet, and return it reloaded from storage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_reload_csv(df: DataFrame, path: str) -> DataFrame:
    """Write and reload ``df`` like :func:`stored`, but as CSV with a header."""
    df.write.csv(path, header=True)
    return df.sparkSession.read.csv(path, df.schema, header=True)


def publish(df: DataFrame, root: str, table_name: str) -> DataFrame:
    """Commit ``df`` as ``table_name`` in a new version under ``root``, and return it reloaded from storage."""
    with new_version(df.sparkSession, root) as version:
        return stored(df, f"{version.folder}/{table_name}")


def read_published(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{get_current_folder(spark, root)}/{table_name}")


def read_versions(
    spark: SparkSession, versions: Iterable[Version], table_name: str, schema: str
) -> DataFrame:
    """Read the union of ``table_name`` across the given versions."""
    return spark.read.schema(schema).parquet(
        *(f"{version.folder}/{table_name}" for version in versions)
    )
