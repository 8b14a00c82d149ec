"""Jobs that ingest telemetry from CSV logs and console captures, and export it as CSV logs."""

from pyspark.sql import DataFrame, SparkSession

from wallwalk.plans.batches import split_by_equal_periods
from wallwalk.session import new_scratch_path, run_concurrently
from wallwalk.sources import console
from wallwalk.sources.logs import (
    aggregate_file_verdicts,
    inspect_logs,
    parse_annotated_logs,
    parse_logs,
    read_log_files,
    refused_files,
)
from wallwalk.sources.run_logs import read_run_log_lines, write_run_logs
from wallwalk.sources.tables import read_records
from wallwalk.sources.versions import new_version, publish, stored
from wallwalk.stores.uploads import UploadStore


def validate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded log's columns can be mapped by name, by position, or not at all."""
    verdicts = aggregate_file_verdicts(inspect_logs(read_log_files(spark, data_dir)))
    return verdicts.select("file_id", "run_id", "verdict", "n_columns", "n_records")


def ingest_log_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load logs with mixed schemas into one typed table, and quarantine files that fail validation.

    ``data_dir`` may also be a folder of CSV logs. Writes ``telemetry`` and ``quarantine``.
    """
    inspected = inspect_logs(read_log_files(spark, data_dir))
    with new_version(spark, out or new_scratch_path(spark, "ingested-logs")) as version:
        telemetry, _ = run_concurrently(
            spark,
            lambda: stored(parse_logs(inspected), f"{version.folder}/telemetry"),
            lambda: refused_files(inspected).write.parquet(
                f"{version.folder}/quarantine"
            ),
        )
    return telemetry


def ingest_annotated_logs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the ten-column logs that CPT learning rejects, including surface and speed. Writes ``telemetry``."""
    telemetry = parse_annotated_logs(inspect_logs(read_log_files(spark, data_dir)))
    return publish(
        telemetry, out or new_scratch_path(spark, "annotated-logs"), "telemetry"
    )


def merge_log_uploads(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge uploads into the store at ``out``, replacing each run's rows with those of its latest valid file."""
    store = UploadStore(spark, out or new_scratch_path(spark, "uploads"))
    for batch in split_by_equal_periods(
        read_log_files(spark, data_dir), "uploaded_at", batches
    ):
        store.merge(batch)
    return store.telemetry()


def export_telemetry_logs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each run's telemetry to ``logs`` in the collector's CSV format, and return the lines read back."""
    with new_version(spark, out or new_scratch_path(spark, "exported-logs")) as version:
        write_run_logs(
            read_records(spark, data_dir, "telemetry"), f"{version.folder}/logs"
        )
    return read_run_log_lines(spark, f"{version.folder}/logs")


def recover_console_telemetry(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse typed telemetry from console output, where records are interleaved with log messages.

    ``data_dir`` may also be a folder of text captures. Writes ``records`` and per-run ``skipped_lines`` counts.
    """
    lines = console.read_console_lines(spark, data_dir)
    with new_version(
        spark, out or new_scratch_path(spark, "console-records")
    ) as version:
        records, _ = run_concurrently(
            spark,
            lambda: stored(console.extract_records(lines), f"{version.folder}/records"),
            lambda: console.count_skipped_lines(lines).write.parquet(
                f"{version.folder}/skipped_lines"
            ),
        )
    return records


def console_status_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the two-leg controller's console status lines into a typed table."""
    return console.extract_status(console.read_console_lines(spark, data_dir))


def console_event_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse front-distance, bump and door events, inferring times from surrounding records. Writes ``events``."""
    events = console.extract_events(console.read_console_lines(spark, data_dir))
    return publish(events, out or new_scratch_path(spark, "console-events"), "events")


def console_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals printed at the end of each run with its last console record."""
    return console.reconcile_totals(console.read_console_lines(spark, data_dir))
