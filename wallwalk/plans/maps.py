"""Jobs that map doors, collisions and run trajectories to floor coordinates."""

from pyspark.sql import DataFrame, SparkSession

from wallwalk.models import alignment
from wallwalk.models.landmarks import find_landmarks
from wallwalk.operators.detection import find_collision_doors, find_ir_doors
from wallwalk.operators.odometry import with_last_position, with_spacing
from wallwalk.reports import corridors
from wallwalk.session import new_scratch_path, materialize
from wallwalk.settings import Mission
from wallwalk.sources.tables import read_records, read_table
from wallwalk.sources.versions import publish


def _find_located_doors(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_records(spark, data_dir, "readings")
    return with_last_position(
        materialize(find_ir_doors(readings).drop("score")), readings
    )


def door_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position of each detected door and the spacing between doors within a run."""
    return with_spacing(materialize(_find_located_doors(spark, data_dir))).drop("seq")


def door_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster door detections across runs into door landmarks for each corridor."""
    return find_landmarks(
        _find_located_doors(spark, data_dir), read_table(spark, data_dir, "runs")
    )


def collision_hotspots(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Find the grid cells with the most collisions in each corridor (five by default)."""
    return corridors.find_collision_hotspots(
        read_records(spark, data_dir, "readings"),
        read_table(spark, data_dir, "runs"),
        top,
    )


def corridor_coverage_approx(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate weekly and overall floor coverage per corridor. Writes mergeable ``weekly_sketches``."""
    readings = read_table(spark, data_dir, "readings")
    runs = read_table(spark, data_dir, "runs")
    sketches = corridors.build_weekly_coverage_sketches(readings, runs)
    return corridors.coverage(
        publish(sketches, out or new_scratch_path(spark, "coverage"), "weekly_sketches")
    )


def align_run_trajectories(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    door_gap_s: float = 5.0,
    min_runs: int = alignment.MIN_RUNS,
    tolerance_mm: float = alignment.TOLERANCE_MM,
    max_iterations: int = alignment.MAX_ITERATIONS,
) -> DataFrame:
    """Correct odometry drift by aligning each corridor's runs on their shared doors.

    Doors are inferred from collisions more than ``door_gap_s`` apart. Writes ``corrections``, with each run's residual
    before and after alignment and whether the fit converged.
    """
    readings = read_records(spark, data_dir, "readings")
    runs = read_table(spark, data_dir, "runs")
    doors = materialize(find_collision_doors(readings, Mission(door_gap_s=door_gap_s)))
    sightings = alignment.find_door_sightings(doors, readings, runs, min_runs)
    corrections = alignment.fit_corrections(sightings, tolerance_mm, max_iterations)
    corrections = publish(
        corrections, out or new_scratch_path(spark, "alignment"), "corrections"
    )
    return alignment.align_positions(readings, runs, corrections)
