"""Streaming source over a directory of incoming Parquet files."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wallwalk.functions.clock import delay_us, seconds_to_micros
from wallwalk.session import task_count
from wallwalk.settings import Intake
from wallwalk.sources.tables import SCHEMAS

MB_PER_TASK = 64
# A micro-batch may contain only one run, which a single task must hold regardless of cluster size.
MAX_BATCH_MB = 256

_END_OF_STREAM_TIMESTAMP = "9000-01-01 00:00:00Z"


def get_max_batch_bytes(spark: SparkSession, intake: Intake) -> int:
    return math.ceil(
        2**20 * (intake.batch_mb or min(MB_PER_TASK * task_count(spark), MAX_BATCH_MB))
    )


@dataclass(frozen=True)
class Feed:
    """A file source for rows of ``table``, which land in ``folder`` roughly in arrival order.

    Each micro-batch reads ``files_per_trigger`` files if set, and otherwise up to the byte limit from ``intake``.
    """

    spark: SparkSession
    folder: str
    table: str
    intake: Intake = Intake()
    files_per_trigger: int | None = None

    @property
    def wait_ms(self) -> int:
        """The watermark delay: how long after its event time a record may still appear in the feed."""
        return -(
            -seconds_to_micros(self.intake.max_delay_s + self.intake.disorder_s) // 1000
        )

    def rows(self) -> DataFrame:
        """Return all rows, including late ones."""
        return self.arrivals.filter(F.isnotnull("run_id"))

    def on_time(self, condition: Column) -> DataFrame:
        """Return the records that match ``condition`` and are not late.

        A record with an event time before the watermark is considered lagging.
        """
        return self._unless_late(
            self.arrivals.withWatermark("received_at", f"{self.wait_ms} milliseconds"),
            condition,
        )

    def on_time_by_event_time(self, condition: Column) -> DataFrame:
        """Like :meth:`on_time`, but with the watermark on ``ts``, as Spark's time windows require.

        Spark uses the minimum of a query's watermarks. The second one, on arrival time, adds no rows; it prevents
        a robot whose clock runs ahead from closing the other robots' windows.
        """
        watermark_delay = f"{self.wait_ms + 1000} milliseconds"
        arrival_watermark_df = (
            self.arrivals.select(F.col("received_at").alias("ts"))
            .withWatermark("ts", watermark_delay)
            .filter("ts IS NULL")
        )
        records_df = self._unless_late(
            self.arrivals.withWatermark("ts", watermark_delay), condition
        )
        return records_df.unionByName(arrival_watermark_df, allowMissingColumns=True)

    def reason_to_set_aside(self, record: Column, max_received_us: int) -> Column:
        """Classify a ``record`` struct as ``late``, ``lagging`` or null, given the latest arrival time seen before it."""
        event_time_us = F.unix_micros(record["ts"])
        received_us = F.unix_micros(record["received_at"])
        watermark_us = (max_received_us // 1000 - self.wait_ms) * 1000
        is_lagging = F.lit(watermark_us > 0) & (
            (event_time_us < watermark_us) | (received_us <= watermark_us)
        )
        return F.when(
            received_us - event_time_us > seconds_to_micros(self.intake.max_delay_s),
            "late",
        ).when(is_lagging, "lagging")

    def close(self) -> None:
        """Write an end-of-stream marker that permanently ends the input, so jobs flush their buffered records."""
        end_timestamp = F.lit(_END_OF_STREAM_TIMESTAMP).cast("timestamp")
        marker_df = self.spark.range(1, numPartitions=1).select(
            end_timestamp.alias("ts"), end_timestamp.alias("received_at")
        )
        marker_df.write.parquet(self.folder, mode="append")

    @cached_property
    def arrivals(self) -> DataFrame:
        """The raw stream, including the end-of-stream marker.

        It is a single source, so all its uses in a query see the same micro-batches.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        if self.files_per_trigger:
            return reader.option("maxFilesPerTrigger", self.files_per_trigger).parquet(
                self.folder
            )
        return reader.option(
            "maxBytesPerTrigger", get_max_batch_bytes(self.spark, self.intake)
        ).parquet(self.folder)

    def _unless_late(self, watermarked_df: DataFrame, condition: Column) -> DataFrame:
        # A single predicate that references the time columns is not pushed down below the watermark, so all records advance it.
        return watermarked_df.filter(
            F.when(
                delay_us() <= seconds_to_micros(self.intake.max_delay_s),
                F.isnotnull("run_id") & condition,
            )
        )
