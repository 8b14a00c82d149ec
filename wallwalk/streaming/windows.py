"""Streaming jobs built on Spark's native event-time windows.

These jobs dead-letter the same late records as the other jobs, but Spark still aggregates a late record if its
window has not yet closed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallwalk.functions.records import valid_channel, is_kind
from wallwalk.settings import Mission
from wallwalk.stores.appended import AppendOnlyTable
from wallwalk.streaming.feed import Feed
from wallwalk.streaming.sinks import LiveJob, build_append_job, build_commit_job

_PERIOD_SCHEMA = "corridor_id bigint, period_start timestamp, records bigint, collisions bigint, mean_right_ir double"


def live_bursts(feed: Feed, out: str, mission: Mission = Mission()) -> LiveJob:
    """Build a job that sessionizes collisions and appends each burst to ``bursts`` after the inactivity gap elapses."""
    collisions_df = (
        feed.on_time_by_event_time(is_kind("bump"))
        .select("run_id", "seq", "t_us", "ts")
        .dropDuplicates()
    )
    # Session windows include an event exactly one gap later. Subtract 1 microsecond so that it starts a new burst.
    burst_window = F.session_window("ts", f"{mission.quiet_us - 1} microseconds")
    bursts_df = collisions_df.groupBy("run_id", burst_window).agg(
        F.min("t_us").alias("first_us"),
        F.max("t_us").alias("last_us"),
        F.count("*").alias("collisions"),
        (F.max("t_us") + mission.quiet_us).alias("closes_us"),
    )
    return build_append_job(feed, bursts_df.drop("session_window"), out, "bursts")


def live_corridor_activity(
    feed: Feed,
    out: str,
    runs: DataFrame,
    period: str = "10 minutes",
    every: str = "5 minutes",
) -> LiveJob:
    """Build a job that appends per-corridor sliding-window metrics to ``periods``.

    The metrics are record count, collision count and mean right IR. The stream is pre-aggregated by run, so only one
    row per run and window is joined to the runs table. A window closes for all runs in the same micro-batch, so that
    batch contains every row needed for the window's corridor aggregates.
    """
    records_df = feed.on_time_by_event_time(F.lit(True)).select(
        "run_id",
        "seq",
        "ts",
        is_kind("bump").alias("collided"),
        F.when(is_kind("ir"), valid_channel("right")).alias("ir"),
    )
    run_metrics_df = (
        records_df.dropDuplicates(["run_id", "seq", "ts"])
        .groupBy("run_id", F.window("ts", period, every))
        .agg(
            F.count("*").alias("records"),
            F.count_if("collided").alias("collisions"),
            F.sum("ir").alias("ir_sum"),
            F.count("ir").alias("ir_count"),
        )
    )
    table = AppendOnlyTable(feed.spark, f"{out}/periods", "periods", _PERIOD_SCHEMA)

    def commit_batch(closed_windows_df: DataFrame, batch_id: int) -> None:
        corridor_metrics_df = (
            closed_windows_df.join(
                runs.select("run_id", "corridor_id"), "run_id", "left"
            )
            .groupBy("corridor_id", F.col("window.start").alias("period_start"))
            .agg(
                F.sum("records").alias("records"),
                F.sum("collisions").alias("collisions"),
                F.try_divide(F.sum("ir_sum"), F.sum("ir_count")).alias("mean_right_ir"),
            )
        )
        table.append(corridor_metrics_df, batch_id)

    return build_commit_job(feed, run_metrics_df, out, commit_batch, table.read)
