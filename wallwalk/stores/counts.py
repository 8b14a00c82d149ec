"""Incremental model updates from batches of telemetry."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wallwalk.functions.classes import VARIABLES
from wallwalk.models.cpts import MODEL_SCHEMA, fit_cpts, sum_counts
from wallwalk.operators.cleaning import MEASUREMENTS, clean_telemetry
from wallwalk.operators.crowding import plan_skew_mitigation
from wallwalk.operators.features import (
    COUNTERS,
    discretize_features,
    with_previous_counters,
)
from wallwalk.operators.joins import join_facts
from wallwalk.operators.slices import Order
from wallwalk.session import materialize
from wallwalk.sources.model_files import write_model
from wallwalk.sources.versions import get_current_version, read_versions
from wallwalk.stores.dated import (
    append_partitioned_by_date,
    read_matching_periods,
    time_columns,
)
from wallwalk.stores.keyed import KeyedTable, get_batch_label

_SEGMENT_KEYS = ("run_id", "period")
_ROW_SCHEMA = (
    "t_us bigint, seq bigint, bumps bigint, doors bigint, distance double, ir double"
)
_SEGMENT_COUNTS_SCHEMA = (
    f"run_id bigint, period bigint, first struct<{_ROW_SCHEMA}>, last struct<{_ROW_SCHEMA}>, "
    "counts array<struct<door: boolean, bump_cat: string, ir_cat: string, wall_cat: string, n: bigint>>"
)
_CELL_COLUMNS = [variable.column for variable in VARIABLES]


class CountStore:
    """Stores joint counts per five-minute run segment, the underlying cleaned rows, and a model snapshot per batch.

    A late-arriving row changes the next row's features, so counts are not additive across batches. Only the segments
    affected by a batch are recomputed from their stored rows. A segment's first row depends on the previous segment,
    so each segment's first and last rows are stored separately, and the first is counted when the model is fitted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_versions: int = KeyedTable.max_versions,
    ) -> None:
        self._spark, self._root = spark, root
        self.run_counts = KeyedTable(
            spark,
            root,
            "run_counts",
            _SEGMENT_COUNTS_SCHEMA,
            _SEGMENT_KEYS,
            max_versions,
        )

    def merge(self, telemetry: DataFrame, batch_label: str) -> None:
        """Merge a batch into the counts. Rows are deduplicated, so the latest batch can be resubmitted as it grows.

        Resubmitting a batch after a later one has been committed is a no-op.
        """
        current_version = get_current_version(self._spark, self._root)
        is_this_batch = F.col("batch") == batch_label
        if (
            current_version
            and batch_label != get_batch_label(current_version)
            and not self.models().filter(is_this_batch).isEmpty()
        ):
            return
        cleaned_df = clean_telemetry(telemetry).withColumns(time_columns())
        incoming_df = materialize(
            cleaned_df.select(
                *_SEGMENT_KEYS, "event_date", "t_us", "seq", *MEASUREMENTS
            )
        )
        existing_df = read_matching_periods(
            incoming_df,
            f"{self._root}/rows",
            f"run_id bigint, period bigint, {_ROW_SCHEMA}",
        )
        affected_df = join_facts(
            existing_df,
            incoming_df.select(*_SEGMENT_KEYS).distinct(),
            _SEGMENT_KEYS,
            "left_semi",
        )
        combined_df = incoming_df.drop("event_date").unionByName(affected_df)
        with self.run_counts.transaction(batch_label) as version:
            self.run_counts.write(
                _count_by_segment(
                    combined_df.transform(plan_skew_mitigation(combined_df))
                ),
                version,
            )
            append_partitioned_by_date(incoming_df, f"{self._root}/rows")
            model = write_model(
                fit_cpts(_merge_segment_counts(self.run_counts.read(version))),
                version.folder,
            )
            models = (
                self.models()
                .filter(~is_this_batch)
                .unionByName(model.withColumn("batch", F.lit(batch_label)))
            )
            models.hint("rebalance").write.parquet(f"{version.folder}/models")

    def models(self) -> DataFrame:
        """Return the model snapshot taken after each ``batch``."""
        version = get_current_version(self._spark, self._root)
        return read_versions(
            self._spark,
            [version] if version else [],
            "models",
            f"batch string, {MODEL_SCHEMA}",
        )


def _count_by_segment(df: DataFrame) -> DataFrame:
    row = F.struct("t_us", "seq", *MEASUREMENTS)
    has_previous_row = F.isnotnull("previous_bumps").alias("is_inner")
    return (
        discretize_features(with_previous_counters(df, Order(keys=_SEGMENT_KEYS)))
        .groupBy(*_SEGMENT_KEYS, *_CELL_COLUMNS, has_previous_row)
        .agg(
            F.min(row).alias("first"), F.max(row).alias("last"), F.count("*").alias("n")
        )
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.collect_list(
                F.when(F.col("is_inner"), F.struct(*_CELL_COLUMNS, "n"))
            ).alias("counts"),
        )
    )


def _merge_segment_counts(segments: DataFrame) -> DataFrame:
    """Sum the joint counts across all segments, including each segment's first row."""
    previous_row = F.lag("last").over(Window.partitionBy("run_id").orderBy("period"))
    first_rows_df = segments.select(
        "counts",
        "first.*",
        *(previous_row[name].alias(f"previous_{name}") for name in COUNTERS),
    )
    first_row_count = F.struct(*_CELL_COLUMNS, F.lit(1).cast("bigint").alias("n"))
    return sum_counts(
        discretize_features(first_rows_df).select(
            F.inline(F.array_append("counts", first_row_count))
        )
    )
