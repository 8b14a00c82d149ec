"""Consolidate all fleet data sources into a single telemetry table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallwalk.functions.clock import seconds_to_micros
from wallwalk.operators.consolidation import (
    TelemetrySource,
    choose_sources,
    consolidate,
    deduplicate_and_number,
    filter_to_runs,
)
from wallwalk.operators.detection import find_ir_doors
from wallwalk.operators.snapshots import (
    select_collector_records,
    build_telemetry_snapshots,
)
from wallwalk.session import new_scratch_path, materialize
from wallwalk.settings import Collector, Detector
from wallwalk.sources import console, logs
from wallwalk.sources.tables import read_records, read_table
from wallwalk.sources.versions import new_version, stored


def consolidate_fleet_telemetry(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tick_s: float = Collector.tick_s,
    detector: Detector = Detector(),
) -> DataFrame:
    """Consolidate all runs into one table, using the highest-priority source available for each run.

    The priority order is typed telemetry, uploaded log files, console output, then raw readings.
    Writes ``telemetry`` and ``doubtful_runs``, which lists runs available from multiple sources or with no usable rows.
    """
    sources = [
        _telemetry_source(read_records(spark, data_dir, "telemetry")),
        _log_file_source(read_table(spark, data_dir, "log_files")),
        _console_source(read_table(spark, data_dir, "console_lines")),
        _readings_source(read_records(spark, data_dir, "readings"), tick_s, detector),
    ]
    source_selection = materialize(choose_sources(sources))
    with new_version(
        spark, out or new_scratch_path(spark, "fleet-telemetry")
    ) as version:
        source_selection.filter(F.size("offered_by") != 1).write.parquet(
            f"{version.folder}/doubtful_runs"
        )
        telemetry = consolidate(
            sources, source_selection, read_table(spark, data_dir, "runs")
        )
        return stored(telemetry, f"{version.folder}/telemetry")


def _telemetry_source(telemetry: DataFrame) -> TelemetrySource:
    candidates = telemetry.withColumn("offers", F.lit(True))
    return TelemetrySource(
        "telemetry",
        candidates,
        lambda selected_runs: deduplicate_and_number(
            filter_to_runs(telemetry, selected_runs)
        ),
    )


def _log_file_source(log_files: DataFrame) -> TelemetrySource:
    """Build a source from each run's latest valid log file, even if that file has no records."""
    inspected = logs.inspect_logs(log_files)
    verdicts = materialize(logs.aggregate_file_verdicts(inspected))
    latest_uploads = logs.get_latest_uploads(verdicts).withColumn(
        "is_current", F.lit(True)
    )
    candidates = verdicts.join(latest_uploads, ["run_id", "file_id"], "left")

    def build_rows(selected_runs: DataFrame) -> DataFrame:
        return logs.parse_current_logs(
            inspected, filter_to_runs(latest_uploads, selected_runs)
        ).withColumnRenamed("seq", "row_no")

    return TelemetrySource(
        "log_files",
        candidates.withColumn("offers", F.expr("is_current AND n_records > 0")),
        build_rows,
    )


def _console_source(lines: DataFrame) -> TelemetrySource:
    def build_rows(selected_runs: DataFrame) -> DataFrame:
        return deduplicate_and_number(
            materialize(filter_to_runs(console.extract_records(lines), selected_runs)),
            console.LINE_ORDER,
        )

    return TelemetrySource(
        "console_lines", lines.withColumn("offers", console.is_record()), build_rows
    )


def _readings_source(
    readings: DataFrame, tick_s: float, detector: Detector
) -> TelemetrySource:
    def build_rows(selected_runs: DataFrame) -> DataFrame:
        records = select_collector_records(filter_to_runs(readings, selected_runs))
        snapshots = build_telemetry_snapshots(
            records, materialize(find_ir_doors(records, detector)), tick_s
        )
        return snapshots.withColumn(
            "row_no", F.expr(f"t_us div {seconds_to_micros(tick_s)} + 1")
        )

    return TelemetrySource(
        "readings", readings.withColumn("offers", F.col("t_us") >= 0), build_rows
    )
