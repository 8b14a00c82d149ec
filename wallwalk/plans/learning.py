"""Jobs that learn the conditional probability tables (CPTs)."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallwalk.functions.classes import WALL_PROBABILITY_COLUMNS, surface_label
from wallwalk.functions.clock import seconds_to_micros
from wallwalk.models import cpts
from wallwalk.models.incomplete import fit_with_missing_values
from wallwalk.models.inference import SENSOR_TABLES
from wallwalk.models.ir_classes import fit_ir_classes
from wallwalk.models.structure import select_best_structure
from wallwalk.operators.cleaning import MEASUREMENTS, count_exclusions
from wallwalk.operators.features import extract_evidence, extract_features
from wallwalk.plans.batches import split_by_month
from wallwalk.reports.corridors import compute_door_priors
from wallwalk.session import new_scratch_path, materialize, run_concurrently
from wallwalk.settings import Collector
from wallwalk.sources import logs
from wallwalk.sources.model_files import write_cpt_tables, write_model, write_models
from wallwalk.sources.tables import read_records, read_table
from wallwalk.sources.versions import new_version
from wallwalk.stores.counts import CountStore


def telemetry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean telemetry, convert cumulative counters to events, and discretize each row's values into classes."""
    return extract_features(read_records(spark, data_dir, "telemetry"))


def exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped during cleaning, by run and reason."""
    return count_exclusions(read_table(spark, data_dir, "telemetry"))


def learn_cpts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Learn the door prior and the three CPTs from all telemetry. Writes ``model``."""
    telemetry = read_records(
        spark, data_dir, "telemetry", required=("run_id", "seq", "t_us", *MEASUREMENTS)
    )
    with new_version(spark, out or new_scratch_path(spark, "model")) as version:
        return write_model(
            cpts.fit_network(extract_features(telemetry)), version.folder
        )


def learn_and_export(
    telemetry: DataFrame, folder: str, network: tuple[cpts.Cpt, ...] = cpts.NETWORK
) -> DataFrame:
    """Fit and return the model. Writes ``model``, its three CSV tables and per-run ``exclusions``."""
    model, _ = run_concurrently(
        telemetry.sparkSession,
        lambda: write_model(
            cpts.fit_network(extract_features(telemetry), network), folder
        ),
        lambda: count_exclusions(telemetry).write.parquet(f"{folder}/exclusions"),
    )
    write_cpt_tables(model, folder)
    return model


def learn_cpts_from_logs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Learn the CPTs from each run's latest valid CSV log, and return the rounded probabilities.

    ``data_dir`` may also be a folder of CSV logs. Writes the three CSV tables, ``model``, ``exclusions`` and
    ``refused_files``.
    """
    inspected = logs.inspect_logs(logs.read_log_files(spark, data_dir))
    verdicts = materialize(logs.aggregate_file_verdicts(inspected))
    records = logs.parse_current_logs(inspected, logs.get_latest_uploads(verdicts))
    # Counters accumulate in line order and timestamps may be missing, so derive t_us from the line number.
    telemetry = records.select(
        "run_id",
        "seq",
        (F.col("seq") * seconds_to_micros(Collector.tick_s)).alias("t_us"),
        *MEASUREMENTS,
    )
    with new_version(spark, out or new_scratch_path(spark, "tables")) as version:
        model, _ = run_concurrently(
            spark,
            lambda: learn_and_export(materialize(telemetry), version.folder),
            lambda: logs.refused_files(verdicts).write.csv(
                f"{version.folder}/refused_files", header=True
            ),
        )
    return cpts.round_probabilities(model)


def learn_cpts_frequency_smoothed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Learn the CPTs, smoothing relative bump frequencies instead of counts, and return the rounded probabilities.

    Writes the three CSV tables, ``model`` and ``exclusions``.
    """
    telemetry = read_records(spark, data_dir, "telemetry")
    with new_version(spark, out or new_scratch_path(spark, "tables")) as version:
        return cpts.round_probabilities(
            learn_and_export(telemetry, version.folder, cpts.FREQUENCY_SMOOTHED_NETWORK)
        )


def update_cpts_incrementally(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge monthly telemetry batches into the count store at ``out``, and return the model as of each month."""
    store = CountStore(spark, out or new_scratch_path(spark, "counts"))
    for month, batch in split_by_month(
        read_records(spark, data_dir, "telemetry"), "received_at"
    ):
        store.merge(batch, month.isoformat())
    return (
        store.models()
        .select(F.to_date("batch").alias("batch_month"), "*")
        .drop("batch")
    )


def conditional_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsmoothed conditional frequencies for the bump and wall CPTs, over all class combinations."""
    tables = [
        replace(table, estimate=cpts.frequency_estimator(unseen=0.0))
        for table in SENSOR_TABLES
    ]
    return cpts.fit_network(telemetry_features(spark, data_dir), tables)


def _build_wide_cpt(
    spark: SparkSession, data_dir: str, table: cpts.Cpt, columns: tuple[str, ...]
) -> DataFrame:
    model = cpts.round_probabilities(
        cpts.fit_network(telemetry_features(spark, data_dir), [table])
    )
    return cpts.pivot_cpt(model, table, columns).orderBy("ordinal")


def door_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of a door given the number of new bumps and the wall distance."""
    return _build_wide_cpt(
        spark, data_dir, cpts.DOOR_RATE, ("p_door",)
    ).withColumnRenamed("n", "door_rows")


def wall_cpt_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the wall CPT to one row per IR class and door flag, with a rounded probability column per class."""
    return _build_wide_cpt(
        spark, data_dir, cpts.WALL_GIVEN_IR_AND_DOOR, WALL_PROBABILITY_COLUMNS
    ).drop("n")


def bumps_cpt_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the bump CPT to one row per door flag, with a rounded probability column per class."""
    return _build_wide_cpt(
        spark, data_dir, cpts.BUMPS_GIVEN_DOOR, ("p_none", "p_one", "p_two", "p_more")
    ).drop("n")


def door_prior_by_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the prior probability of a door row in each corridor."""
    return compute_door_priors(
        telemetry_features(spark, data_dir), read_table(spark, data_dir, "runs")
    )


def cpts_by_surface_speed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Learn one model per floor surface and configured speed. Writes all models to ``model``."""
    group_cols = ["surface", "speed"]
    runs = read_table(spark, data_dir, "runs").withColumn(
        "surface", surface_label(F.col("surface"))
    )
    counts = cpts.joint_counts_by_run_attributes(
        telemetry_features(spark, data_dir), runs.select("run_id", *group_cols)
    )
    with new_version(
        spark, out or new_scratch_path(spark, "surface-models")
    ) as version:
        return write_models(
            cpts.fit_cpts(counts, by=group_cols), version.folder, group_cols
        )


def cpts_per_robot(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Learn one model per robot in a single pass. Writes all models to ``model``."""
    group_cols = ["robot_id"]
    runs = read_table(spark, data_dir, "runs").select("run_id", *group_cols)
    counts = cpts.joint_counts_by_run_attributes(
        telemetry_features(spark, data_dir), runs
    ).dropna(subset=group_cols)
    with new_version(spark, out or new_scratch_path(spark, "robot-models")) as version:
        return write_models(
            cpts.fit_cpts(counts, by=group_cols), version.folder, group_cols
        )


def cpts_from_incomplete_rows(
    spark: SparkSession, data_dir: str, out: str | None = None, iterations: int = 20
) -> DataFrame:
    """Learn the network by expectation maximization, including rows with missing values. Writes ``model``."""
    model = fit_with_missing_values(
        extract_evidence(read_records(spark, data_dir, "telemetry")), iterations
    )
    with new_version(spark, out or new_scratch_path(spark, "model")) as version:
        return write_model(model, version.folder)


def learn_network_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the assumed network structure by scoring every candidate parent set and flagging the best DAG."""
    return select_best_structure(telemetry_features(spark, data_dir))


def learn_ir_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the boundaries of the three IR classes to the fleet's readings."""
    return fit_ir_classes(read_table(spark, data_dir, "telemetry"))
