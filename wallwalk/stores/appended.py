"""An append-only table written in numbered batches."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wallwalk.sources.versions import (
    Version,
    get_current_version,
    new_version,
    read_versions,
    get_version,
)


class _Entry(NamedTuple):
    """Metadata in a version's label: last batch ID, batch count, previous live version and a caller-defined mark."""

    batch: int
    batches: int
    earlier: int
    mark: int

    @classmethod
    def of(cls, version: Version) -> "_Entry":
        return cls(*map(int, version.label.split(".")))


@dataclass(frozen=True)
class AppendOnlyTable:
    """A versioned table ``name`` under ``root``, to which each batch is appended exactly once.

    Whenever ``fan_in`` versions hold the same number of batches, they are compacted into one. Both the number of
    folders read and the number of times a row is rewritten therefore grow logarithmically with the batch count.
    """

    spark: SparkSession
    root: str
    name: str
    schema: str
    fan_in: int = 16

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        mark: int = 0,
        also: Callable[[DataFrame, str], None] | None = None,
    ) -> None:
        """Append a batch unless already committed. The ``also`` callback can write extra output in the same commit."""
        versions = self.live_versions()
        if versions and _Entry.of(versions[0]).batch >= batch_id:
            return
        n_batches, n_compacted, step = 1, 0, self.fan_in - 1
        while [
            _Entry.of(version).batches
            for version in versions[n_compacted : n_compacted + step]
        ] == [n_batches] * step:
            n_batches, n_compacted = n_batches * self.fan_in, n_compacted + step
        entry = _Entry(
            batch_id,
            n_batches,
            versions[n_compacted].number if versions[n_compacted:] else 0,
            mark,
        )
        with new_version(self.spark, self.root, ".".join(map(str, entry))) as version:
            existing_df = read_versions(
                df.sparkSession, versions[:n_compacted], self.name, self.schema
            )
            existing_df.unionByName(df).write.parquet(f"{version.folder}/{self.name}")
            if also:
                also(df, version.folder)

    def mark(self) -> int:
        """Return the ``mark`` committed with the latest batch, or 0 if no batch has been committed."""
        version = get_current_version(self.spark, self.root)
        return _Entry.of(version).mark if version else 0

    def read(self) -> DataFrame:
        return read_versions(self.spark, self.live_versions(), self.name, self.schema)

    def live_versions(self) -> list[Version]:
        """Return the versions that together contain every batch exactly once, newest first."""
        versions = [get_current_version(self.spark, self.root)]
        while versions[-1]:
            versions.append(
                get_version(self.spark, self.root, _Entry.of(versions[-1]).earlier)
            )
        return versions[:-1]
