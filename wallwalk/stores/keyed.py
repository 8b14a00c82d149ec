"""Upserts into a Parquet table, for clusters without a transactional table format."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wallwalk.operators.joins import join_facts
from wallwalk.sources.versions import (
    Version,
    list_versions_from_base,
    new_version,
    read_versions,
)

_FULL, _CHANGES = "full", "changes"


def _is_full_snapshot(version: Version) -> bool:
    """Return whether the version is a full snapshot rather than one batch's changes."""
    return version.label.startswith(_FULL)


def get_batch_label(version: Version) -> str:
    return version.label.partition(".")[2]


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, merge-on-read table ``name`` under ``root``, with one row per key.

    An upsert writes only its input rows, so its cost scales with the batch size. Reads return the latest row per
    key. Once there are ``max_versions`` live versions, the next upsert compacts the table into a full snapshot.
    """

    spark: SparkSession
    root: str
    name: str
    schema: str
    keys: tuple[str, ...]
    max_versions: int = 32

    def read(self, pending_version: Version | None = None) -> DataFrame:
        """Read the committed table, including the changes in ``pending_version`` if given."""
        return self._newest(
            self._scan(
                [*self.live_versions(), *([pending_version] if pending_version else [])]
            )
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match ``keys_df`` on all its columns, which must be immutable for each key."""
        return self._newest(
            join_facts(
                self._scan(self.live_versions()),
                keys_df.distinct(),
                keys_df.columns,
                "left_semi",
            )
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows. ``df`` must have at most one row per key."""
        with self.transaction() as version:
            self.write(df, version)

    @contextmanager
    def transaction(self, batch_label: str = "rows") -> Iterator[Version]:
        """Yield a version for :meth:`write`. Other tables written to its folder are committed atomically with it."""
        version_type = (
            _FULL if len(self.live_versions()) >= self.max_versions else _CHANGES
        )
        with new_version(
            self.spark, self.root, f"{version_type}.{batch_label}"
        ) as version:
            yield version

    def write(self, df: DataFrame, version: Version) -> None:
        version_number = F.lit(version.number).cast("bigint")
        df = df.select(*self._columns).withColumn("_version", version_number)
        if _is_full_snapshot(version):
            df = self._newest(
                self._scan(self.live_versions()).unionByName(df)
            ).withColumn("_version", version_number)
        df.write.parquet(f"{version.folder}/{self.name}")

    def live_versions(self) -> list[Version]:
        """Return the latest full snapshot and all later versions."""
        return list_versions_from_base(self.spark, self.root, _is_full_snapshot)

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _scan(self, versions: Iterable[Version]) -> DataFrame:
        return read_versions(
            self.spark, versions, self.name, f"{self.schema}, _version bigint"
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self._columns), "_version").alias("_row")
        output_columns = (
            name if name in self.keys else f"_row.{name}" for name in self._columns
        )
        return df.groupBy(*self.keys).agg(latest_row).select(*output_columns)
