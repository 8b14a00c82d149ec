"""Jobs for manually tuned conditional probability tables (CPTs) and IR calibration."""

from pyspark.sql import DataFrame, SparkSession

from wallwalk.models import cpts, tuned
from wallwalk.models.calibration import fit_least_squares
from wallwalk.models.robust_calibration import fit_huber
from wallwalk.operators.features import extract_features
from wallwalk.plans.batches import split_by_equal_periods
from wallwalk.plans.learning import telemetry_features
from wallwalk.session import new_scratch_path, materialize
from wallwalk.sources.tables import read_records, read_table
from wallwalk.stores.edits import TunedCellStore
from wallwalk.stores.robots import RobotStore


def merge_cpt_edits(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge manual edits, including deletes, into the tuned cell store at ``out``."""
    store = TunedCellStore(spark, out or new_scratch_path(spark, "tuned-cells"))
    for batch in split_by_equal_periods(
        read_table(spark, data_dir, "cpt_edits"), "edited_at", batches
    ):
        store.merge(batch)
    return store.cells()


def normalize_tuned_cpts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the tuned CPTs so that each row of weights is a probability distribution."""
    return tuned.normalize_cells(
        tuned.get_current_cells(read_table(spark, data_dir, "cpt_edits"))
    )


def audit_tuned_cpts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each robot's tuned CPTs for missing cells, unknown labels, invalid weights and incorrect sums."""
    return tuned.audit_cells(read_table(spark, data_dir, "cpt_edits"))


def tuned_vs_learned_cpts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tuned probability with the per-robot and fleet-wide learned probabilities."""
    run_robots = read_table(spark, data_dir, "runs").select("run_id", "robot_id")
    counts = materialize(
        cpts.joint_counts_by_run_attributes(
            telemetry_features(spark, data_dir), run_robots
        )
    )
    return tuned.compare_with_learned(
        tuned.get_current_cells(read_table(spark, data_dir, "cpt_edits")),
        fleet_model=cpts.fit_cpts(cpts.sum_counts(counts)),
        robot_models=cpts.fit_cpts(counts, by=["robot_id"]),
    )


def tuned_door_probability_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cleaned telemetry row with its robot's tuned door CPT as of the row's timestamp."""
    features = extract_features(read_records(spark, data_dir, "telemetry"), keep=["ts"])
    runs = read_table(spark, data_dir, "runs")
    edits = read_table(spark, data_dir, "cpt_edits")
    return tuned.door_probability_asof(features, runs, edits)


def fit_ir_calibration(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit each robot's IR calibration by least squares, and upsert it into the copy of the robots table at ``out``."""
    robots = read_table(spark, data_dir, "robots")
    calibrations = materialize(
        fit_least_squares(read_table(spark, data_dir, "calibration_samples"), robots)
    )
    RobotStore(spark, out or new_scratch_path(spark, "robots")).recalibrate(
        robots, calibrations.filter("fitted")
    )
    return calibrations


def robust_ir_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each robot's IR calibration with Huber regression to limit the influence of outlier samples."""
    return fit_huber(read_table(spark, data_dir, "calibration_samples"))
