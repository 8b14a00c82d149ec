"""The landing table for raw records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wallwalk.functions.clock import US_PER_DAY
from wallwalk.functions.geometry import POSE_COLUMNS
from wallwalk.functions.numeric import floor_div, known
from wallwalk.functions.records import is_kind
from wallwalk.operators.crowding import SkewMitigation, plan_skew_mitigation
from wallwalk.sources import files
from wallwalk.sources.tables import SCHEMAS
from wallwalk.stores.dated import (
    PERIOD_US,
    TIME_COLUMNS_SCHEMA,
    append_partitioned_by_date,
    read_matching_periods,
    time_columns,
)

VERDICT_STORED = "stored"

_LANDED_SCHEMA = (
    f"{SCHEMAS['readings']}, verdict string, area string, {TIME_COLUMNS_SCHEMA}"
)
_AREA_PARTITIONS = ("area=records", "area=quarantine")

# Hash buckets per date. Range partitioning would require sampling, and therefore a second scan of the store.
_NUM_BUCKETS = 4

# A batch's (run_id, period) pairs are hashed to this many values, which bounds the size of their broadcast.
_SEGMENT_HASHES = 2**22


def record_verdict() -> Column:
    return (
        F.when(~is_kind("ir", "pose", "bump", "button"), "unknown_kind")
        .when(
            is_kind("ir") & (F.isnull("sensors") | (F.size("sensors") == 0)),
            "no_sensors",
        )
        .when(
            is_kind("pose") & ~known(*(f"pose.{field}" for field in POSE_COLUMNS)),
            "no_pose",
        )
        .otherwise(VERDICT_STORED)
    )


class RecordStore:
    """Stores valid records under ``area=records`` and invalid ones under ``area=quarantine``, partitioned by date.

    Each batch appends only records that are not already stored. This drops duplicates however late they arrive,
    without unbounded state, and makes an interrupted batch safe to retry. Duplicates share the same event time, so
    only the five-minute periods present in the batch are searched.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def merge(self, readings: DataFrame) -> None:
        """Deduplicate and append a batch. One shuffle co-locates duplicates with stored keys and groups rows by date."""
        incoming_df = readings.transform(
            SkewMitigation(plan_skew_mitigation(readings).repeating_runs)
        ).withColumns(time_columns())
        candidate_keys = read_matching_periods(
            incoming_df,
            self._root,
            "run_id bigint, seq bigint, period bigint",
            _AREA_PARTITIONS,
        )
        segment_hash = F.pmod(F.xxhash64("run_id", "period"), F.lit(_SEGMENT_HASHES))
        batch_segments = F.broadcast(
            incoming_df.select(segment_hash.alias("segment")).distinct()
        )
        existing_keys = candidate_keys.join(
            batch_segments, segment_hash == F.col("segment"), "left_semi"
        ).withColumn("is_landed", F.lit(True))
        partition_keys = {
            "day": floor_div(F.col("period"), US_PER_DAY // PERIOD_US),
            "lane": segment_hash % _NUM_BUCKETS,
        }
        dedup_window = Window.partitionBy(*partition_keys, "run_id", "seq").orderBy(
            F.desc("is_landed")
        )
        new_df = (
            incoming_df.unionByName(existing_keys, allowMissingColumns=True)
            .withColumns(partition_keys)
            .repartition(*partition_keys)
            .withColumn("copy", F.row_number().over(dedup_window))
            .filter("copy = 1 AND is_landed IS NULL")
            .select(*incoming_df.columns, record_verdict().alias("verdict"))
        )
        area = F.when(F.col("verdict") == VERDICT_STORED, "records").otherwise(
            "quarantine"
        )
        append_partitioned_by_date(
            new_df.withColumn("area", area), self._root, ["area"], by_time=True
        )

    def landed(self) -> DataFrame:
        """Return both valid and quarantined records with their ``verdict``."""
        paths = [self._root] if files.exists(self._spark, self._root) else []
        return self._spark.read.schema(_LANDED_SCHEMA).parquet(*paths)

    def daily_counts(self) -> DataFrame:
        """Count records and distinct runs per date, kind and verdict."""
        grouped = self.landed().groupBy("event_date", "kind", "verdict")
        return grouped.agg(
            F.count("*").alias("records"), F.count_distinct("run_id").alias("n_runs")
        )
