"""Store for telemetry from uploaded logs. A run's latest valid file replaces its earlier rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallwalk.operators.joins import join_facts
from wallwalk.session import materialize, run_concurrently
from wallwalk.sources.logs import (
    aggregate_file_verdicts,
    inspect_logs,
    is_accepted,
    get_latest_uploads,
    parse_logs,
    refused_files,
)
from wallwalk.sources.versions import Version, list_versions_from_base, read_versions
from wallwalk.stores.keyed import KeyedTable, get_batch_label

_COMPACTED_LABEL = "compacted"

_LEDGER_SCHEMA = "file_id bigint, run_id bigint, uploaded_at timestamp, verdict string, n_records bigint, state string"
_TELEMETRY_SCHEMA = (
    "run_id bigint, seq bigint, file_id bigint, t_us bigint, bumps bigint, doors bigint, distance double, "
    "ir double, x double, y double, heading double"
)
_QUARANTINE_SCHEMA = "file_id bigint, run_id bigint, file_name string, uploaded_at timestamp, verdict string, content string"


class UploadStore:
    """Maintains a file ledger, the telemetry of current files, and a quarantine table of refused files.

    The ledger determines which rows are visible, so a run is replaced atomically without rewriting other
    runs. Merges are idempotent and independent of batch order. Compaction drops superseded rows once the
    table spans more than ``max_versions`` versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_versions: int = KeyedTable.max_versions,
    ) -> None:
        self._spark = spark
        self._ledger = KeyedTable(
            spark, root, "ledger", _LEDGER_SCHEMA, ("file_id",), max_versions
        )

    def merge(self, log_files: DataFrame) -> None:
        changes_df = materialize(self._ledger_changes(log_files))

        def inspect_new_files(state: str) -> DataFrame:
            new_entries_df = changes_df.filter(
                F.isnull("old_state") & (F.col("state") == state)
            )
            return inspect_logs(log_files.join(new_entries_df, "file_id", "left_semi"))

        with self._ledger.transaction() as version:
            run_concurrently(
                self._spark,
                lambda: parse_logs(inspect_new_files("current")).write.parquet(
                    f"{version.folder}/telemetry"
                ),
                lambda: refused_files(inspect_new_files("refused")).write.parquet(
                    f"{version.folder}/quarantine"
                ),
                lambda: self._ledger.write(changes_df, version),
            )
        if len(self.live_versions()) > self._ledger.max_versions:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table without superseded rows, so readers no longer have to filter them out."""
        with self._ledger.transaction(_COMPACTED_LABEL) as version:
            self.telemetry().write.parquet(f"{version.folder}/telemetry")
            self.quarantine().write.parquet(f"{version.folder}/quarantine")
            self._ledger.write(self._ledger.read(), version)

    def live_versions(self) -> list[Version]:
        return list_versions_from_base(
            self._spark,
            self._ledger.root,
            lambda version: get_batch_label(version) == _COMPACTED_LABEL,
        )

    def _ledger_changes(self, log_files: DataFrame) -> DataFrame:
        """Return the new files and the files they supersede, each with its updated ``state``."""
        metadata_columns = ["file_id", "run_id", "uploaded_at", "verdict", "n_records"]
        existing_df = self._ledger.lookup(log_files.select("run_id"))
        candidates_df = (
            aggregate_file_verdicts(inspect_logs(log_files))
            .select(*metadata_columns)
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*metadata_columns)
            .agg(F.max("state").alias("old_state"))
        )
        latest_df = get_latest_uploads(candidates_df).select(
            "file_id", F.lit(True).alias("is_newest")
        )
        state = (
            F.when(~is_accepted(), "refused")
            .when(F.col("is_newest"), "current")
            .otherwise("superseded")
        )
        return (
            candidates_df.join(latest_df, "file_id", "left")
            .withColumn("state", state)
            .filter("state IS DISTINCT FROM old_state")
        )

    def telemetry(self) -> DataFrame:
        """Return the telemetry rows from each run's current file."""
        telemetry_df = read_versions(
            self._spark, self.live_versions(), "telemetry", _TELEMETRY_SCHEMA
        )
        current_files_df = self._ledger.read().filter("state = 'current'")
        return join_facts(
            telemetry_df, current_files_df.select("file_id"), "file_id", "left_semi"
        ).select(*telemetry_df.columns)

    def ledger(self) -> DataFrame:
        """Return every file with its state (``refused``, ``current`` or ``superseded``) and stored row count."""
        row_counts_df = (
            self.telemetry().groupBy("file_id").agg(F.count("*").alias("stored_rows"))
        )
        files_df = self._ledger.read().select("file_id", "run_id", "verdict", "state")
        return files_df.join(row_counts_df, "file_id", "left").fillna(
            0, ["stored_rows"]
        )

    def quarantine(self) -> DataFrame:
        return read_versions(
            self._spark, self.live_versions(), "quarantine", _QUARANTINE_SCHEMA
        )
