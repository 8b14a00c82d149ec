"""Streaming jobs and sinks with exactly-once write semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wallwalk.session import materialize, overridden, run_concurrently
from wallwalk.sources.tables import SCHEMAS
from wallwalk.stores.appended import AppendOnlyTable
from wallwalk.streaming.feed import Feed


@dataclass(frozen=True)
class LiveJob:
    """A streaming write and its result. Restarting with the same ``out`` resumes from the checkpoint."""

    spark: SparkSession
    out: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(
        self, partitions: int | None = None, **trigger_options: object
    ) -> StreamingQuery:
        """Start the streaming query, passing ``trigger_options`` to ``DataStreamWriter.trigger``.

        ``partitions`` overrides the session's shuffle partition count, which cannot change after the first start.
        """
        writer = self.writer.option("checkpointLocation", f"{self.out}/checkpoint")
        with overridden(
            self.spark,
            {"spark.sql.shuffle.partitions": partitions} if partitions else {},
        ):
            return writer.trigger(
                **(trigger_options or {"processingTime": "0 seconds"})
            ).start()

    def catch_up(self, partitions: int | None = None) -> DataFrame:
        """Process all available data, stop the query, and return the current result."""
        query = self.start(partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def get_dead_letter_table(feed: Feed, out: str) -> AppendOnlyTable:
    """Return the dead-letter table for the job at ``out``, which stores each late record in full with a ``reason``."""
    return AppendOnlyTable(
        feed.spark, f"{out}/late", "late", f"{SCHEMAS[feed.table]}, reason string"
    )


def build_merge_job(
    stream_df: DataFrame,
    out: str,
    merge: Callable[[DataFrame], None],
    read_result: Callable[[], DataFrame],
) -> LiveJob:
    """Build a job that passes each micro-batch to ``merge``, which must be idempotent."""
    return LiveJob(
        stream_df.sparkSession,
        out,
        stream_df.writeStream.foreachBatch(lambda batch_df, _: merge(batch_df)),
        read_result,
    )


def build_commit_job(
    feed: Feed,
    stream_df: DataFrame,
    out: str,
    commit: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
) -> LiveJob:
    """Build a job that calls ``commit`` with each micro-batch of ``stream_df`` and its batch ID.

    ``stream_df`` is derived from the feed's on-time records. The other records in the same batch go to the
    dead-letter table (see :func:`get_dead_letter_table`). ``commit`` must be idempotent, as a batch may be replayed.
    """
    dead_letter_table = get_dead_letter_table(feed, out)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_received_us, observation = dead_letter_table.mark(), Observation()
        observed_df = batch_df.observe(
            observation, F.max(F.unix_micros("record.received_at")).alias("newest_us")
        )
        flagged_df = observed_df.withColumn(
            "reason", feed.reason_to_set_aside(F.col("record"), max_received_us)
        )
        output_df = materialize(
            flagged_df.filter(
                "row IS NOT NULL OR reason IS NOT NULL AND record.run_id IS NOT NULL"
            )
        )
        max_received_us = max(max_received_us, observation.get["newest_us"] or 0)
        run_concurrently(
            batch_df.sparkSession,
            lambda: commit(
                output_df.filter("row IS NOT NULL").select("row.*"), batch_id
            ),
            lambda: dead_letter_table.append(
                output_df.filter("row IS NULL").select("record.*", "reason"),
                batch_id,
                max_received_us,
            ),
        )

    combined_df = stream_df.select(F.struct("*").alias("row")).unionByName(
        feed.arrivals.select(F.struct("*").alias("record")), allowMissingColumns=True
    )
    return LiveJob(
        feed.spark, out, combined_df.writeStream.foreachBatch(write_batch), read_result
    )


def build_append_job(
    feed: Feed, stream_df: DataFrame, out: str, table_name: str
) -> LiveJob:
    """Build a job that appends each row of ``stream_df`` to ``table_name`` exactly once."""
    table = AppendOnlyTable(
        feed.spark, f"{out}/{table_name}", table_name, stream_df.schema.toDDL()
    )
    return build_commit_job(feed, stream_df, out, table.append, table.read)
