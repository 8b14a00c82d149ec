"""Inference and evaluation jobs for the learned Bayesian network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallwalk.functions.classes import WALL_PROBABILITY_COLUMNS
from wallwalk.functions.geometry import POSE_COLUMNS
from wallwalk.models import evaluation, motion, tuned_beliefs
from wallwalk.models.cpts import fit_network
from wallwalk.models.inference import (
    BELIEF_COLUMNS,
    with_belief,
    with_wall_distribution,
)
from wallwalk.models.tuned import get_current_cells
from wallwalk.models.wall_filter import filter_wall_distance
from wallwalk.operators.features import extract_evidence_and_features, extract_features
from wallwalk.plans.learning import telemetry_features
from wallwalk.reports.corridors import belief_grid
from wallwalk.session import new_scratch_path, materialize, run_concurrently
from wallwalk.sources.model_files import (
    read_sensor_tables,
    write_model,
    write_sensor_tables,
)
from wallwalk.sources.tables import read_records, read_table
from wallwalk.sources.versions import new_version, write_and_reload_csv


def belief_map_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute the door probability for every telemetry row. Writes ``model`` and the CSV ``belief_map``."""
    evidence, features = extract_evidence_and_features(
        read_records(spark, data_dir, "telemetry")
    )
    with new_version(spark, out or new_scratch_path(spark, "belief-map")) as version:
        model = write_model(fit_network(features), version.folder)
        return write_and_reload_csv(
            with_belief(evidence, model).select(*BELIEF_COLUMNS),
            f"{version.folder}/belief_map",
        )


def belief_from_tuned_cpts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tables: str | None = None,
) -> DataFrame:
    """Compute each telemetry row's door belief from its robot's hand-tuned CPTs, alongside the fleet model's belief.

    Untuned or invalid CPT rows fall back to the learned values. ``tables`` is an optional directory of exported and
    adjusted CSV tables to use instead of ``cpt_edits``; without a ``robot_id`` column they apply to all runs. Writes
    the fleet's ``model`` and, as CSV, the two tuned tables, ``unusable_rows`` and ``belief_map``.
    """
    evidence, features = extract_evidence_and_features(
        read_records(spark, data_dir, "telemetry")
    )
    cells = (
        read_sensor_tables(spark, tables)
        if tables
        else get_current_cells(read_table(spark, data_dir, "cpt_edits"))
    )
    validated_rows = materialize(tuned_beliefs.validate_tuned_rows(cells))
    with new_version(spark, out or new_scratch_path(spark, "tuned-beliefs")) as version:
        folder = version.folder
        model, *_ = run_concurrently(
            spark,
            lambda: write_model(fit_network(features), folder),
            lambda: write_sensor_tables(
                tuned_beliefs.normalize_valid_rows(validated_rows), folder
            ),
            lambda: tuned_beliefs.unusable_rows(validated_rows).write.csv(
                f"{folder}/unusable_rows", header=True
            ),
        )
        tuned_cpts = materialize(
            tuned_beliefs.normalize_valid_rows(
                tuned_beliefs.validate_tuned_rows(read_sensor_tables(spark, folder))
            )
        )
        beliefs = tuned_beliefs.with_tuned_belief(
            evidence, read_table(spark, data_dir, "runs"), model, tuned_cpts
        )
        return write_and_reload_csv(beliefs, f"{folder}/belief_map")


def corridor_belief_grid(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate the door beliefs of all runs into a grid map of each corridor. Writes the CSV ``belief_grid``."""
    evidence, features = extract_evidence_and_features(
        read_records(spark, data_dir, "telemetry"), keep=POSE_COLUMNS
    )
    beliefs = with_belief(evidence, fit_network(features))
    with new_version(spark, out or new_scratch_path(spark, "belief-grid")) as version:
        return write_and_reload_csv(
            belief_grid(beliefs, read_table(spark, data_dir, "runs")),
            f"{version.folder}/belief_grid",
        )


def wall_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution over the four wall distance classes for each row with a valid IR reading."""
    evidence, features = extract_evidence_and_features(
        read_records(spark, data_dir, "telemetry")
    )
    scored = with_wall_distribution(
        evidence.filter(F.isnotnull("ir_cat")), fit_network(features)
    )
    return scored.select("run_id", "seq", "ir_cat", "door", *WALL_PROBABILITY_COLUMNS)


def wall_belief_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's wall distance from IR readings alone, using a recursive Bayes filter."""
    return filter_wall_distance(read_records(spark, data_dir, "telemetry"))


def belief_from_motion_config(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute a door belief and a wall distribution for each list of range readings, conditioned on angle and speed.

    Writes ``model`` and the CSV ``belief_map``.
    """
    runs = read_table(spark, data_dir, "runs")
    network = motion.fit_motion_network(
        read_records(spark, data_dir, "telemetry"), runs
    )
    features = motion.extract_motion_features(
        read_records(spark, data_dir, "readings"), runs
    )
    with new_version(
        spark, out or new_scratch_path(spark, "motion-beliefs")
    ) as version:
        scored = motion.with_motion_belief(
            features, write_model(network, version.folder)
        )
        beliefs = scored.select(
            "run_id",
            "seq",
            "t_us",
            "x",
            "y",
            "angle",
            "speed",
            "ir_cat",
            "belief",
            *WALL_PROBABILITY_COLUMNS,
        )
        return write_and_reload_csv(beliefs, f"{version.folder}/belief_map")


def belief_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check probability calibration by computing the observed door rate in each belief bin."""
    return evaluation.compute_reliability_curve(telemetry_features(spark, data_dir))


def run_surprise_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how poorly the fleet model fits each run, to detect faulty robots and anomalous corridors."""
    return evaluation.compute_run_surprise(telemetry_features(spark, data_dir))


def cross_validate_belief(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Compare the network, the door CPT and the prior-only baseline on held-out runs."""
    return evaluation.cross_validate(telemetry_features(spark, data_dir), folds)


def door_rate_bootstrap(
    spark: SparkSession, data_dir: str, resamples: int = 400
) -> DataFrame:
    """Estimate the standard error of each door probability by bootstrapping whole runs."""
    return evaluation.bootstrap_door_rates(
        telemetry_features(spark, data_dir), resamples
    )


def cpt_weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week distribution drift, to show when retraining is needed."""
    return evaluation.compute_weekly_drift(
        extract_features(read_records(spark, data_dir, "telemetry"), keep=["ts"])
    )
