"""Jobs that analyze the two-leg mission and the wall-following controllers."""

from pyspark.sql import DataFrame, SparkSession

from wallwalk.models.calibration import fit_least_squares, validate_calibration_lines
from wallwalk.operators.activity import (
    find_inactive_intervals,
    mark_inactive,
    extract_mission_events,
)
from wallwalk.operators.control import (
    audit_proportional,
    find_control_ticks,
    trace_columns,
    trace_control,
)
from wallwalk.operators.legs import segment_legs
from wallwalk.reports.missions import (
    compute_control_quality,
    summarize_odometry,
    summarize_outcomes_by_corridor,
)
from wallwalk.reports.recalibration import summarize_impact_by_leg, replay_control
from wallwalk.session import new_scratch_path, materialize
from wallwalk.settings import Mission, PidControl, ProportionalControlConfig
from wallwalk.sources.tables import read_records, read_table
from wallwalk.sources.versions import new_version, stored


def run_legs(
    spark: SparkSession, data_dir: str, mission: Mission = Mission()
) -> DataFrame:
    """Split each run into its right-wall and left-wall legs, and report each leg's outcome."""
    return segment_legs(read_records(spark, data_dir, "readings"), mission)


def reading_activity(
    spark: SparkSession, data_dir: str, mission: Mission = Mission()
) -> DataFrame:
    """Flag each IR reading that the controller ignored because its robot was paused or recovering."""
    return mark_inactive(read_records(spark, data_dir, "readings"), mission)


def inactive_intervals(
    spark: SparkSession, data_dir: str, mission: Mission = Mission()
) -> DataFrame:
    """List the intervals in which a robot was paused or recovering from a collision."""
    return find_inactive_intervals(read_records(spark, data_dir, "readings"), mission)


def control_ticks(
    spark: SparkSession, data_dir: str, mission: Mission = Mission()
) -> DataFrame:
    """Average the active wall-side readings of each leg in pairs, as the controller does."""
    readings = read_records(spark, data_dir, "readings")
    events = extract_mission_events(readings)
    return find_control_ticks(
        readings, materialize(segment_legs(events, mission)), mission, events
    )


def two_leg_control_trace(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    mission: Mission = Mission(),
    control: PidControl = PidControl(),
) -> DataFrame:
    """Derive each control tick's distance, PID correction, wheel speeds and doors. Writes ``legs`` and ``trace``."""
    readings = read_records(spark, data_dir, "readings")
    events = extract_mission_events(readings)
    with new_version(spark, out or new_scratch_path(spark, "control-trace")) as version:
        legs = stored(segment_legs(events, mission), f"{version.folder}/legs")
        return stored(
            trace_control(readings, legs, mission, control, events),
            f"{version.folder}/trace",
        )


def recalibration_impact(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    calibrations: str | None = None,
    mission: Mission = Mission(),
    control: PidControl = PidControl(),
) -> DataFrame:
    """Replay each leg's control with its robot's fitted IR calibration, and report distance and steering changes.

    ``calibrations`` is an optional path to a Parquet table of ``robot_id``, ``cal_a`` and ``cal_b``, used instead of
    fitting the coefficients. Writes ``calibrations`` and the replayed ``trace``.
    """
    if calibrations:
        coefficients = validate_calibration_lines(spark.read.parquet(calibrations))
    else:
        coefficients = fit_least_squares(
            *(
                read_table(spark, data_dir, name)
                for name in ("calibration_samples", "robots")
            )
        )
    readings = read_records(spark, data_dir, "readings")
    events = extract_mission_events(readings)
    legs = materialize(segment_legs(events, mission))
    original_trace = trace_control(
        readings, legs, mission, control, events, keep=["seq", "ir"]
    )
    with new_version(spark, out or new_scratch_path(spark, "recalibration")) as version:
        coefficients = stored(coefficients, f"{version.folder}/calibrations")
        replayed_trace = materialize(
            replay_control(
                original_trace,
                read_table(spark, data_dir, "runs"),
                coefficients,
                control,
            )
        )
        replayed_trace.select(trace_columns()).write.parquet(f"{version.folder}/trace")
    return summarize_impact_by_leg(replayed_trace)


def control_quality_by_leg(
    spark: SparkSession,
    data_dir: str,
    mission: Mission = Mission(),
    control: PidControl = PidControl(),
) -> DataFrame:
    """Summarize PID wall-following performance per leg: tracking error, saturation and oscillation."""
    return compute_control_quality(control_ticks(spark, data_dir, mission), control)


def p_control_audit(
    spark: SparkSession,
    data_dir: str,
    control: ProportionalControlConfig = ProportionalControlConfig(),
) -> DataFrame:
    """Derive the proportional controller's correction and wheel speeds for every IR reading."""
    return audit_proportional(read_records(spark, data_dir, "readings"), control)


def mission_outcomes(
    spark: SparkSession, data_dir: str, mission: Mission = Mission()
) -> DataFrame:
    """Count completed, overrun and incomplete two-leg runs per corridor, and report completion times."""
    return summarize_outcomes_by_corridor(
        run_legs(spark, data_dir, mission), read_table(spark, data_dir, "runs")
    )


def run_odometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged run's path length, displacement, rotation and actual speed."""
    return summarize_odometry(read_records(spark, data_dir, "telemetry"))
