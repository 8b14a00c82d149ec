"""Jobs for door detection and detector evaluation."""

from pyspark.sql import DataFrame, SparkSession

from wallwalk.models.marks import fit_detector_scores
from wallwalk.operators import detection
from wallwalk.operators.odometry import DOOR_PASSED_MM, find_doors_passed
from wallwalk.reports import detectors
from wallwalk.session import new_scratch_path
from wallwalk.settings import Detector, Mission
from wallwalk.sources.tables import read_records, read_table
from wallwalk.sources.versions import publish


def door_scores(
    spark: SparkSession, data_dir: str, detector: Detector = Detector()
) -> DataFrame:
    """Compute a door score for every IR reading from its IR jump and the bumper evidence so far."""
    return detection.score_doors(read_records(spark, data_dir, "readings"), detector)


def detect_doors(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    detector: Detector = Detector(),
) -> DataFrame:
    """Detect each run's doors by fusing IR jumps with bumper hits and debouncing the detections. Writes ``doors``."""
    doors = detection.find_ir_doors(read_records(spark, data_dir, "readings"), detector)
    return publish(doors, out or new_scratch_path(spark, "doors"), "doors")


def collision_doors(
    spark: SparkSession, data_dir: str, mission: Mission = Mission()
) -> DataFrame:
    """Count doors from collisions alone, and assign every collision to its door."""
    return detection.assign_collisions_to_doors(
        read_records(spark, data_dir, "readings"), mission
    )


def collision_bursts(
    spark: SparkSession, data_dir: str, mission: Mission = Mission()
) -> DataFrame:
    """Sessionize each run's collisions into bursts, by default with an eight-second inactivity gap."""
    return detection.find_bursts(read_records(spark, data_dir, "readings"), mission)


def door_passed_ago(
    spark: SparkSession, data_dir: str, offset_mm: float = DOOR_PASSED_MM
) -> DataFrame:
    """Find when a robot has travelled ``offset_mm`` (10 cm by default) past each door."""
    return find_doors_passed(read_records(spark, data_dir, "telemetry"), offset_mm)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's length, collision count and door count from each detector."""
    return detectors.summarize_runs(read_records(spark, data_dir, "readings"))


def detector_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the doors that the IR detector would find under each of 36 parameter combinations."""
    return detectors.sweep_settings(read_records(spark, data_dir, "readings"))


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the doors detected from IR jumps with those detected from collisions, per run."""
    return detectors.measure_agreement(read_records(spark, data_dir, "readings"))


def detector_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of both detectors against the hand-labelled doors."""
    readings = read_records(spark, data_dir, "readings")
    marks = read_table(spark, data_dir, "door_marks")
    return detectors.measure_accuracy(readings, marks)


def door_ir_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a door's IR signature by averaging the channels in the seconds around collision-detected doors."""
    readings = read_records(spark, data_dir, "readings")
    return detectors.profile_ir_around_doors(
        readings, detection.find_collision_doors(readings)
    )


def learn_detector_scores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate the detector's fixed scores from the hand-labelled doors. Writes ``scores``."""
    scores = fit_detector_scores(
        read_records(spark, data_dir, "readings"),
        read_table(spark, data_dir, "door_marks"),
    )
    return publish(scores, out or new_scratch_path(spark, "detector-scores"), "scores")
