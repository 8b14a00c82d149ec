"""Structured Streaming jobs.

With ``feed``, a job processes the files that have landed in that folder since it last ran with the same ``out``,
and returns its cumulative result. Otherwise, it replays the entire recorded table, in a version folder under ``out``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wallwalk.operators.odometry import DOOR_PASSED_MM
from wallwalk.plans.learning import learn_cpts
from wallwalk.session import new_scratch_path, task_count
from wallwalk.settings import Collector, Detector, Intake, Mission, PidControl
from wallwalk.sources import files
from wallwalk.sources.model_files import load_model
from wallwalk.sources.tables import read_table, table_path
from wallwalk.sources.versions import get_current_version
from wallwalk.streaming import doors, ingest, learning, missions, windows
from wallwalk.streaming.feed import Feed
from wallwalk.streaming.replay import prepare_replay_feed
from wallwalk.streaming.sinks import LiveJob


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    feed: str | None,
    intake: Intake,
    table: str,
    job_factory: Callable[..., LiveJob],
    *job_args: object,
) -> DataFrame:
    out = out or new_scratch_path(spark, job_factory.__name__)
    if feed:
        source = Feed(spark, feed, table, intake)
    else:
        input_paths = [table_path(data_dir, table)]
        input_paths += [
            path
            for arg in job_args
            if isinstance(arg, DataFrame)
            for path in arg.inputFiles()
        ]
        fingerprint = files.compute_fingerprint(
            spark, input_paths, job_factory.__name__, intake, job_args
        )
        source, out = prepare_replay_feed(
            spark, data_dir, table, out, intake, fingerprint
        )
    return job_factory(source, out, *job_args).catch_up(partitions=task_count(spark))


def stream_ingest_readings(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Ingest and deduplicate raw records, quarantine those with invalid payloads, and count both by day."""
    return _run_stream_job(
        spark, data_dir, out, feed, intake, "readings", ingest.live_records
    )


def stream_run_status(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Maintain a table of each run's latest counters and wall distance."""
    return _run_stream_job(
        spark, data_dir, out, feed, intake, "telemetry", ingest.live_status
    )


def stream_log_uploads(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Validate logs as they are uploaded, update the telemetry table, and return the ledger of processed files."""
    return _run_stream_job(
        spark, data_dir, out, feed, intake, "log_files", ingest.live_uploads
    )


def stream_detect_doors(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: str | None = None,
    detector: Detector = Detector(),
    intake: Intake = Intake(),
) -> DataFrame:
    """Detect doors from IR jumps in the readings stream, handling out-of-order records."""
    return _run_stream_job(
        spark, data_dir, out, feed, intake, "readings", doors.live_ir_doors, detector
    )


def stream_collect_telemetry(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: str | None = None,
    collector: Collector = Collector(),
    detector: Detector = Detector(),
    intake: Intake = Intake(),
) -> DataFrame:
    """Run the collector on the readings stream, emitting a snapshot of each run's state every half second."""
    return _run_stream_job(
        spark,
        data_dir,
        out,
        feed,
        intake,
        "readings",
        doors.live_collector,
        collector,
        detector,
    )


def stream_collision_doors(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: str | None = None,
    mission: Mission = Mission(),
    intake: Intake = Intake(),
) -> DataFrame:
    """Count doors from collisions in the readings stream, and report the robot's position at each door."""
    return _run_stream_job(
        spark,
        data_dir,
        out,
        feed,
        intake,
        "readings",
        doors.live_collision_doors,
        mission,
    )


def stream_front_samples(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: str | None = None,
    collector: Collector = Collector(),
    intake: Intake = Intake(),
) -> DataFrame:
    """Emit each run's front distance, throttled to at most one sample every five seconds."""
    return _run_stream_job(
        spark,
        data_dir,
        out,
        feed,
        intake,
        "readings",
        doors.live_front_samples,
        collector,
    )


def stream_door_passed_ago(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: str | None = None,
    offset_mm: float = DOOR_PASSED_MM,
    intake: Intake = Intake(),
) -> DataFrame:
    """Emit an event once a robot has traveled ``offset_mm`` (10 cm by default) past a door."""
    return _run_stream_job(
        spark,
        data_dir,
        out,
        feed,
        intake,
        "telemetry",
        doors.live_doors_passed,
        offset_mm,
    )


def stream_collision_bursts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: str | None = None,
    mission: Mission = Mission(),
    intake: Intake = Intake(),
) -> DataFrame:
    """Sessionize collisions into bursts, emitting each burst after an eight-second inactivity gap."""
    return _run_stream_job(
        spark, data_dir, out, feed, intake, "readings", windows.live_bursts, mission
    )


def stream_corridor_activity(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Monitor collisions and IR levels per corridor over ten-minute sliding windows."""
    runs = read_table(spark, data_dir, "runs")
    return _run_stream_job(
        spark,
        data_dir,
        out,
        feed,
        intake,
        "readings",
        windows.live_corridor_activity,
        runs,
    )


def stream_run_legs(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: str | None = None,
    mission: Mission = Mission(),
    intake: Intake = Intake(),
) -> DataFrame:
    """Track each run's current leg and whether it has completed or overrun."""
    return _run_stream_job(
        spark, data_dir, out, feed, intake, "readings", missions.live_legs, mission
    )


def stream_two_leg_control(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: str | None = None,
    mission: Mission = Mission(),
    control: PidControl = PidControl(),
    intake: Intake = Intake(),
) -> DataFrame:
    """Derive the PID control trace from the readings stream, handling pauses, collisions and the wall-side switch."""
    return _run_stream_job(
        spark,
        data_dir,
        out,
        feed,
        intake,
        "readings",
        missions.live_control_trace,
        mission,
        control,
    )


def stream_learn_cpts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Learn the CPTs online, publishing a new model after every micro-batch."""
    return _run_stream_job(
        spark, data_dir, out, feed, intake, "telemetry", learning.live_learner
    )


def stream_belief(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: str | None = None,
    intake: Intake = Intake(),
) -> DataFrame:
    """Score streaming telemetry with the model saved under ``model``, learning one first if none exists."""
    out = out or new_scratch_path(spark, "live-beliefs")
    model_root = f"{out}/model"
    if not get_current_version(spark, model_root):
        learn_cpts(spark, data_dir, model_root)
    return _run_stream_job(
        spark,
        data_dir,
        out,
        feed,
        intake,
        "telemetry",
        learning.live_beliefs,
        load_model(spark, model_root),
    )
