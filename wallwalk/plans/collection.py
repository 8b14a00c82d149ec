"""Jobs that transform raw records into telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallwalk.operators import signals
from wallwalk.operators.cleaning import limit_run_duration
from wallwalk.operators.detection import find_ir_doors
from wallwalk.operators.snapshots import (
    select_collector_records,
    resample,
    build_telemetry_snapshots,
)
from wallwalk.plans.learning import learn_and_export
from wallwalk.reports.detectors import compute_final_totals
from wallwalk.session import new_scratch_path, materialize, run_concurrently
from wallwalk.settings import Collector, Detector
from wallwalk.sources import files
from wallwalk.sources.model_files import load_model
from wallwalk.sources.run_logs import read_run_logs, write_run_logs
from wallwalk.sources.tables import read_records, read_table, table_path
from wallwalk.sources.versions import get_current_version, new_version, stored


def collect_telemetry(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    collector: Collector = Collector(),
    detector: Detector = Detector(),
) -> DataFrame:
    """Detect doors in each run's records and snapshot its state every half second, up to the run duration limit.

    Writes ``telemetry``, the CSV ``logs``, ``front_samples`` and each run's final ``totals``.
    """
    readings = read_records(spark, data_dir, "readings")
    with new_version(spark, out or new_scratch_path(spark, "collected")) as version:
        return _run_collector(readings, version.folder, collector, detector)


def _run_collector(
    readings: DataFrame, folder: str, collector: Collector, detector: Detector
) -> DataFrame:
    spark, readings = readings.sparkSession, select_collector_records(
        limit_run_duration(readings, collector.run_limit_s)
    )

    def write_telemetry_and_logs(doors: DataFrame) -> DataFrame:
        telemetry = stored(
            build_telemetry_snapshots(readings, doors, collector.tick_s),
            f"{folder}/telemetry",
        )
        write_run_logs(telemetry, f"{folder}/logs")
        return telemetry

    doors, _ = run_concurrently(
        spark,
        lambda: materialize(find_ir_doors(readings, detector)),
        lambda: signals.sample_front(readings, collector.front_every_s).write.parquet(
            f"{folder}/front_samples"
        ),
    )
    telemetry, _ = run_concurrently(
        spark,
        lambda: write_telemetry_and_logs(doors),
        lambda: compute_final_totals(readings, doors).write.parquet(f"{folder}/totals"),
    )
    return telemetry


def collect_and_learn_cpts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    collector: Collector = Collector(),
    detector: Detector = Detector(),
) -> DataFrame:
    """Write CSV logs under ``collected``, then fit the CPTs from those logs and write them under ``learned``.

    Rerunning with the same ``out`` skips completed stages. A stage is recomputed if it is incomplete, or if its input
    or config has changed.
    """
    out = out or new_scratch_path(spark, "workflow")
    collected_path = f"{out}/collected"
    learned_path = f"{out}/learned"
    input_label = files.compute_fingerprint(
        spark, [table_path(data_dir, "readings")], collector, detector
    )
    logs_version = get_current_version(spark, collected_path)
    model_version = get_current_version(spark, learned_path)
    if not logs_version or logs_version.label != input_label:
        with new_version(spark, collected_path, input_label) as logs_version:
            _run_collector(
                read_records(spark, data_dir, "readings"),
                logs_version.folder,
                collector,
                detector,
            )
    input_label = f"logs-{logs_version.number}"
    if not model_version or model_version.label != input_label:
        telemetry = read_run_logs(spark, f"{logs_version.folder}/logs").withColumn(
            "seq", F.col("t_us")
        )
        with new_version(spark, learned_path, input_label) as version:
            learn_and_export(
                materialize(telemetry.drop("x", "y", "heading")), version.folder
            )
    return load_model(spark, learned_path)


def resample_telemetry(
    spark: SparkSession, data_dir: str, tick_s: float = Collector.tick_s
) -> DataFrame:
    """Resample irregular telemetry to a fixed interval, reporting how stale each tick's values are."""
    return resample(read_records(spark, data_dir, "telemetry"), tick_s)


def front_samples(
    spark: SparkSession, data_dir: str, every_s: float = Collector.front_every_s
) -> DataFrame:
    """Downsample each run's front readings, by default to one every five seconds."""
    return signals.sample_front(read_records(spark, data_dir, "readings"), every_s)


def calibrated_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the left, front and right channels to centimetres with each robot's own calibration."""
    return signals.calibrate_distances(
        *(read_table(spark, data_dir, name) for name in ("readings", "runs", "robots"))
    )


def align_pose_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join every IR reading to the latest pose at or before its timestamp."""
    return signals.align_poses(read_records(spark, data_dir, "readings"))
